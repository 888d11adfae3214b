"""weblens: clickstream and notes-site analytics as Spark DataFrame jobs.

Raw NDJSON page views go through bronze (parse), silver (normalize, quarantine,
deduplicate) and gold (sessionize, funnel, aggregates) into a daily Markdown
report. A second family of jobs turns a table of Markdown notes into slugs,
link graphs, tag pages and a search index.

Every operator is a function from DataFrames to DataFrames, so a caller can
compose them into one Catalyst plan. Only the modules in ``plans`` and
``streaming`` write files.
"""

from weblens.config import PipelineConfig

__all__ = ["PipelineConfig"]
