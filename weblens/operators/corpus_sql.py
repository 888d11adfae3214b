"""Reference SQL (DuckDB dialect) for the corpus jobs defined by text rules.

They read the ``site_docs`` view; the tests compare them with the Spark jobs.
"""

from __future__ import annotations

# Unicode white space (JavaScript's \s without the byte-order mark), in RE2 syntax.
_WS = r"[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_HEADER = r"(?s)\A(?:---|\+\+\+)[ \t]*\r?\n.*?(?m:^)(?:---|\+\+\+)[ \t]*(?:\r?\n|\z)"

_SCAN = f"""
scanned AS (
  SELECT file_path,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(file_path, '^content/', ''), '^/+|/+$', '', 'g'), '\\.(md|html)$', ''),
      '{_WS}', '-', 'g'), '&', '-and-', 'g'), '%', '-percent', 'g'), '[?#]', '', 'g'), '/$', '') AS slug0,
    regexp_replace(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g'), '(?s)%%.*?%%', '', 'g') AS body_text,
    modified_at
  FROM site_docs
  WHERE file_path LIKE '%.md' AND NOT regexp_matches(file_path, '(^|/)(private|templates|\\.obsidian)(/|$)')
),
docs AS (
  SELECT file_path, regexp_replace(slug0, '(^|/)_index$', '\\1index') AS slug, body_text, modified_at FROM scanned
)"""

CORPUS_SCAN_SQL = "WITH " + _SCAN.strip() + "\nSELECT file_path, slug, body_text, modified_at FROM docs"

DOC_SLUGS_SQL = "WITH " + _SCAN.strip() + """
SELECT file_path, slug,
  coalesce(nullif(regexp_replace(regexp_replace(slug, '(^|/)index$', '\\1'), '^/+|/+$', '', 'g'), ''), '/') AS simple_slug,
  string_split(slug, '/')[-1] AS base_name
FROM docs"""

READING_TIME_SQL = "WITH " + _SCAN.strip() + f"""
SELECT slug, CAST(words AS BIGINT) AS words, CAST(ceil(words / 200.0) AS BIGINT) AS minutes
FROM (SELECT slug, len(regexp_extract_all(regexp_replace(body_text, '{_HEADER}', ''), '[^{_WS[1:-1]}]+')) AS words
      FROM docs)"""
