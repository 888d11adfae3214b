"""Named jobs over a folder of tables, each a function of (spark, tables_dir).

These are the entry points a scheduler calls: each reads the tables it
needs from ``tables_dir`` (``<tables_dir>/<name>.parquet``), composes the
operators, and returns a lazy DataFrame with the job's documented columns.
Jobs that store tables write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.config import PipelineConfig
from weblens.functions.slugs import simplify_slug as _simplify
from weblens.operators import audience, cleaning, metrics, quality, sessions as sess
from weblens.operators import corpus as _corpus, links as _links, report as _report
from weblens.operators import pages as _pages, search as _search, site as _site
from weblens.plans import daily_job as _daily, erasure as _erasure, late_events as _late, periods as _periods
from weblens.plans import publish as _publish, search_index as _search_index, upsert as _upsert
from weblens.plans.publish import publish_reports
from weblens.session import cut_lineage, new_work_dir, prepare
from weblens.sources.corpus import read_search_queries, read_site_docs
from weblens.sources.landing import read_landing_files, read_lines

DEFAULT = PipelineConfig()

CLEAN_COLUMNS = ("user_id", "ts", "path", "referrer", "device", "date")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_lines(spark, table_path(tables_dir, "weblog_lines"))


def classified(spark: SparkSession, tables_dir: str, config: PipelineConfig = DEFAULT) -> DataFrame:
    # Lineage values are fixed so that reruns over the same tables give equal rows.
    return cleaning.classify(lines(spark, tables_dir), config, ingest_ts=0, batch_id=0)


def _silver(spark, tables_dir, config=DEFAULT, cl=None):
    cl = classified(spark, tables_dir, config) if cl is None else cl
    return cleaning.clean_events(cl, keep=config.dedup_keep)


def _gold(spark, tables_dir, config=DEFAULT, split=True, silver=None):
    silver = cut_lineage(_silver(spark, tables_dir, config)) if silver is None else silver
    return sess.sessionize(silver, config, split_at_midnight=split)


def _sessions(spark, tables_dir, config=DEFAULT, split=True, silver=None):
    return sess.sessions(_gold(spark, tables_dir, config, split, silver), config, split_at_midnight=split)


def _classified_once(spark, tables_dir):
    """Classified lines materialized once for jobs that read them several times."""
    cl = classified(spark, tables_dir).drop(*[f + "_raw" for f in cleaning.EVENT_FIELDS])
    return cut_lineage(cl)


# --- bronze and silver -------------------------------------------------------

def bronze_events(spark, tables_dir):
    """Every good line as a raw event, fields as written."""
    return cleaning.bronze_events(classified(spark, tables_dir)).select(
        "file_path", "line_no", "day", *cleaning.EVENT_FIELDS)


def bad_lines(spark, tables_dir):
    """Lines that are not exactly one JSON object."""
    return cleaning.bad_lines(classified(spark, tables_dir)).select(
        "file_path", "line_no", "day", "line", "_error")


def normalized_events(spark, tables_dir):
    """Every good line with its five fields normalized."""
    return cleaning.normalized_events(classified(spark, tables_dir))


def quarantine_rows(spark, tables_dir):
    """Rows rejected in cleaning under their first failing check."""
    return cleaning.quarantine_rows(classified(spark, tables_dir)).select(
        "file_path", "line_no", "day", *cleaning.EVENT_FIELDS, "raw_line", "_error")


def clean_events(spark, tables_dir):
    """Silver: one row per (user_id, ts, path); the last landed line wins."""
    return _silver(spark, tables_dir).select(*CLEAN_COLUMNS)


def first_wins_clean_events(spark, tables_dir):
    """Silver variant where the first landed line wins."""
    return cleaning.clean_events(classified(spark, tables_dir), keep="first").select(*CLEAN_COLUMNS)


# --- gold --------------------------------------------------------------------

def sessionized_events(spark, tables_dir):
    """Gold events with gap, boundary flag, session index and id."""
    return _gold(spark, tables_dir).select(*sess.GOLD_EVENT_COLUMNS)


def sessions(spark, tables_dir):
    """One row per session with span, page views, first device, flags, purchases."""
    return _sessions(spark, tables_dir).select(*sess.SESSION_COLUMNS)


def session_paths(spark, tables_dir):
    """Each session's paths in (ts, path) order."""
    return sess.session_paths(_gold(spark, tables_dir))


def session_funnel_flags(spark, tables_dir):
    """The four cumulative funnel flags per session."""
    return _sessions(spark, tables_dir).select("session_id", *sess.DEFAULT_FLAG_NAMES)


def session_purchases(spark, tables_dir):
    """Completed purchase funnels per session."""
    return _sessions(spark, tables_dir).select(
        "session_id", F.col("purchases_in_session").alias("purchases"))


def sessions_across_midnight(spark, tables_dir):
    """Sessions without the daily cut, indexed over each user's whole history."""
    s = sess.sessions(_gold(spark, tables_dir, split=False), DEFAULT,
                      split_at_midnight=False, keep_idx=True)
    return s.select("session_id", "user_id", "date", "session_idx", *sess.SESSION_COLUMNS[3:])


def users_stats(spark, tables_dir):
    """Per-user sessions, purchases, mean duration, events and rank."""
    return metrics.users_stats(_sessions(spark, tables_dir))


def top_paths(spark, tables_dir):
    """The ten most viewed paths."""
    return metrics.top_paths(_silver(spark, tables_dir), DEFAULT.top_k)


def top_paths_per_day(spark, tables_dir):
    """The ten most viewed paths of each day."""
    return metrics.top_paths_per_day(_silver(spark, tables_dir), DEFAULT.top_k)


def device_usage(spark, tables_dir):
    """Silver events per day and device."""
    return metrics.device_usage(_silver(spark, tables_dir)).select("date", "device", "events")


def device_share(spark, tables_dir):
    """Share of each day's events per device."""
    return metrics.device_share(_silver(spark, tables_dir)).select("date", "device", "events", "pct")


def sessions_per_day(spark, tables_dir):
    """Sessions per day."""
    return metrics.sessions_per_day(_sessions(spark, tables_dir))


def funnel(spark, tables_dir):
    """Five-row session funnel with step and overall rates."""
    return metrics.funnel(_sessions(spark, tables_dir), DEFAULT)


def funnel_by_day(spark, tables_dir):
    """The funnel per day."""
    return metrics.funnel(_sessions(spark, tables_dir), DEFAULT, by=["date"])


def funnel_by_device(spark, tables_dir):
    """The funnel per first device of the session."""
    return metrics.funnel(_sessions(spark, tables_dir), DEFAULT, by=["device_first"])


def _line_days(spark, tables_dir):
    return lines(spark, tables_dir).select("day").distinct()


def daily_kpis(spark, tables_dir):
    """Headline report figures per processing day."""
    silver = cut_lineage(_silver(spark, tables_dir))
    return metrics.daily_kpis(silver, _sessions(spark, tables_dir, silver=silver),
                              _line_days(spark, tables_dir))


def kpi_deltas(spark, tables_dir):
    """Change of each KPI from the previous calendar day."""
    return metrics.kpi_deltas(cut_lineage(daily_kpis(spark, tables_dir)))


def user_daily_activity(spark, tables_dir):
    """Per user and day: events, sessions, purchases, first and last time."""
    return metrics.user_daily_activity(_sessions(spark, tables_dir))


def session_duration_quantiles_approx(spark, tables_dir):
    """Approximate p50/p90/p99 session duration per day."""
    return metrics.session_duration_quantiles(_sessions(spark, tables_dir))


def approx_daily_unique_users(spark, tables_dir):
    """Approximate distinct users per day."""
    return metrics.approx_daily_unique_users(_silver(spark, tables_dir))


def approx_top_paths(spark, tables_dir):
    """Most viewed paths per day with bounded memory."""
    return metrics.approx_top_paths(_silver(spark, tables_dir), DEFAULT.top_k)


def session_conversion_by_referrer(spark, tables_dir):
    """Funnel and purchases per first referrer of the session."""
    s = sess.sessions(_gold(spark, tables_dir), DEFAULT, keep_referrer=True)
    return audience.conversion_by_referrer(s)


def bot_traffic_share(spark, tables_dir, threshold: int = audience.BOT_EVENTS_PER_DAY, out_root: str | None = None):
    """Share of each day's traffic from crawlers; their (date, user_id) are stored for other jobs to leave out."""
    activity = cut_lineage(user_daily_activity(spark, tables_dir))
    out = out_root or new_work_dir(spark, "bot_traffic_share")
    audience.bot_days(activity, threshold).write.mode("overwrite").parquet(f"{out}/bot_days")
    return audience.bot_traffic_share(activity, threshold)


def audience_kpis(spark, tables_dir):
    """Daily figures split into people, robots and anonymous visits."""
    cl = _classified_once(spark, tables_dir)
    sessions = _sessions(spark, tables_dir, silver=cut_lineage(_silver(spark, tables_dir, cl=cl)))
    return audience.audience_kpis(cl, cut_lineage(sessions), _line_days(spark, tables_dir))


def period_figures_approx(spark, tables_dir, summaries: str | None = None):
    """Users and session durations of every span of days, from stored daily summaries."""
    path = summaries or new_work_dir(spark, "daily_summaries")
    silver = cut_lineage(_silver(spark, tables_dir))
    days = [str(r["date"]) for r in silver.select("date").distinct().collect()]
    _periods.store_summaries(_periods.daily_summaries(silver, _sessions(spark, tables_dir, silver=silver)), path, days)
    return _periods.period_figures(spark, path)


def weekly_kpis(spark, tables_dir):
    """Headline figures per ISO week with the change from the week before."""
    weeks = audience.weekly_kpis(_sessions(spark, tables_dir), _line_days(spark, tables_dir))
    return audience.with_weekly_changes(cut_lineage(weeks))


def page_transitions(spark, tables_dir):
    """Steps between pages inside sessions, entries and exits included."""
    gold = _gold(spark, tables_dir).select("user_id", "date", "_chunk", "ts", "path", "session_id", "is_new_session")
    return audience.page_transitions(cut_lineage(gold))


def user_retention(spark, tables_dir):
    """Share of the users first seen on a day who come back on each later day."""
    return audience.retention(cut_lineage(audience.cohort_activity(_silver(spark, tables_dir))))


# --- quality -----------------------------------------------------------------

def _counts(spark, tables_dir, cl=None):
    cl = _classified_once(spark, tables_dir) if cl is None else cl
    return quality.day_counts(cl, _silver(spark, tables_dir, cl=cl))


def coverage(spark, tables_dir):
    """Bronze → silver row counts and coverage per day."""
    return quality.coverage(_counts(spark, tables_dir))


def quarantine_summary(spark, tables_dir):
    """Rejected rows per day and reason with their shares."""
    cl = _classified_once(spark, tables_dir)
    return quality.quarantine_summary(cl, _counts(spark, tables_dir, cl))


def reconcile_counts(spark, tables_dir):
    """Per-day balance check of bronze, rejections, duplicates and silver."""
    cl = _classified_once(spark, tables_dir)
    return quality.reconcile(_counts(spark, tables_dir, cl), _silver(spark, tables_dir, cl=cl),
                             cleaning.event_counts(cl))


def landing_alerts(spark, tables_dir):
    """Missing, empty and mis-sized drop files, and high rejection days."""
    files = read_landing_files(spark, table_path(tables_dir, "landing_files"))
    return quality.landing_alerts(files, lines(spark, tables_dir), _counts(spark, tables_dir))


def freshness_check(spark, tables_dir):
    """Whether each day's files landed by 03:00 UTC the next day."""
    prepare(spark)
    files = read_landing_files(spark, table_path(tables_dir, "landing_files"))
    return quality.freshness(files).select("day", "deadline", "last_landed", "late_files", "on_time")


def unusual_file_sizes(spark, tables_dir, k: float = 5.0):
    """Landed files whose size is unusual for their collector and hour."""
    return quality.unusual_file_sizes(read_landing_files(spark, table_path(tables_dir, "landing_files")), k)


def late_event_lag(spark, tables_dir):
    """Lines per processing day by how many days their timestamp lies before it."""
    return quality.late_event_lag(classified(spark, tables_dir)).select(
        "day", F.col("lag_days").cast("int").alias("lag_days"), "rows", "distinct_users")


# --- notes corpus --------------------------------------------------------------


SITEMAP_BASE = "notes.example.org/site"


def _scanned(spark, tables_dir):
    prepare(spark)
    return _corpus.scan(read_site_docs(spark, table_path(tables_dir, "site_docs")))


def _parsed(spark, tables_dir):
    return _corpus.with_front_matter(_scanned(spark, tables_dir))


def _pub(spark, tables_dir):
    return _corpus.published(_parsed(spark, tables_dir))


def _stored_pub(spark, tables_dir):
    """Published notes, parsed once for jobs that read them several times."""
    return cut_lineage(_pub(spark, tables_dir))


def _slugs(pub):
    return pub.select("slug", _simplify(F.col("slug")).alias("simple_slug"))


def _links_of(pub):
    return _links.doc_links(_links.resolve(pub))


def _edges(pub):
    return _links.graph_edges(_links_of(pub), _corpus.tags(pub), _slugs(pub))


def _index(spark, tables_dir):
    pub = _stored_pub(spark, tables_dir)
    return _site.content_index(pub, _links_of(pub))


def corpus_scan(spark, tables_dir):
    """Markdown documents outside ignored folders, keyed by slug."""
    return _scanned(spark, tables_dir)


def doc_slugs(spark, tables_dir):
    """Full slug, simplified slug and base name of every document."""
    return _corpus.slugs(_scanned(spark, tables_dir))


def doc_front_matter(spark, tables_dir):
    """Header fields of every document."""
    return _parsed(spark, tables_dir).select("slug", *_corpus.HEADER_COLUMNS)


def published_docs(spark, tables_dir):
    """Documents the site publishes (drafts removed)."""
    return _pub(spark, tables_dir).select("slug", "file_path", "title")


def doc_dates(spark, tables_dir):
    """Created, modified and published dates per document."""
    return _corpus.dates(_parsed(spark, tables_dir))


def reading_time(spark, tables_dir):
    """Words and reading minutes per document."""
    return _corpus.reading_time(_scanned(spark, tables_dir))


def table_of_contents(spark, tables_dir):
    """Outline entries per document."""
    return _corpus.table_of_contents(_scanned(spark, tables_dir))


def doc_tags(spark, tables_dir):
    """Header and inline tags per document."""
    return _corpus.tags(_parsed(spark, tables_dir))


def alias_redirects(spark, tables_dir):
    """Alias and permalink redirects to canonical slugs."""
    return _site.alias_redirects(_stored_pub(spark, tables_dir))


def doc_links(spark, tables_dir):
    """Distinct resolved internal links of published documents."""
    return _links_of(_stored_pub(spark, tables_dir))


def link_urls(spark, tables_dir):
    """Every internal link rewritten to the relative URL the site emits."""
    return _links.resolve(_stored_pub(spark, tables_dir)).select("src", "ord", "target", "url")


def graph_edges(spark, tables_dir):
    """Site graph edges: links between documents and document → tag."""
    return _edges(_stored_pub(spark, tables_dir))


def broken_links(spark, tables_dir):
    """Links to documents that are not published."""
    pub = _stored_pub(spark, tables_dir)
    return _links.broken_links(_links_of(pub), _slugs(pub), _site.alias_redirects(pub))


def backlinks(spark, tables_dir):
    """Documents linking to each published document."""
    pub = _stored_pub(spark, tables_dir)
    return _links.backlinks(_edges(pub), _slugs(pub))


def orphan_docs(spark, tables_dir):
    """Published documents nothing else links to."""
    pub = _stored_pub(spark, tables_dir)
    return _links.orphans(_links.backlinks(_edges(pub), _slugs(pub)), _links_of(pub))


def node_degree(spark, tables_dir):
    """Edges touching each graph node."""
    pub = _stored_pub(spark, tables_dir)
    return _links.node_degree(_edges(pub), _slugs(pub))


def link_neighbourhood(spark, tables_dir, start: str | None = None, depth: int = 1):
    """Nodes within ``depth`` hops of ``start`` (default: the best-connected document)."""
    pub = _stored_pub(spark, tables_dir)
    edges = cut_lineage(_edges(pub))
    deg = _links.node_degree(edges, _slugs(pub))
    nodes = deg.select("node")
    if start is None:
        docs = deg.where(~F.col("node").startswith("tags/"))
        start_df = docs.orderBy(F.desc("degree"), F.asc("node")).limit(1).select("node")
    else:
        start_df = spark.createDataFrame([(start,)], "node string")
    return _links.neighbourhood(edges, nodes, start_df, depth)


def tag_index(spark, tables_dir):
    """Tag pages with every prefix."""
    pub = _stored_pub(spark, tables_dir)
    return _site.tag_index(_corpus.tags(pub), _slugs(pub))


def folder_rollup(spark, tables_dir):
    """Folder pages: children, totals and newest change."""
    return _site.folder_rollup(_pub(spark, tables_dir))


def recent_notes(spark, tables_dir, k: int = 3):
    """Newest published documents."""
    return _site.recent_notes(_pub(spark, tables_dir), k)


def content_index(spark, tables_dir):
    """One record per published document."""
    return _index(spark, tables_dir)


def doc_descriptions(spark, tables_dir):
    """Short plain-text summary per published document."""
    return _index(spark, tables_dir).select("slug", "description")


def sitemap(spark, tables_dir, base: str = SITEMAP_BASE):
    """Public URL and last modification per published document."""
    return _site.sitemap(_index(spark, tables_dir), base)


def search_postings(spark, tables_dir):
    """Inverted index of title, content and tag tokens."""
    return _search.postings(_index(spark, tables_dir))


def _queries(spark, tables_dir):
    return read_search_queries(spark, table_path(tables_dir, "search_queries"))


def search_results(spark, tables_dir, index_root: str | None = None):
    """Answers to every logged search query, from the search index at ``index_root``, which is built if missing."""
    root = index_root or new_work_dir(spark, "search_index")
    if not _search_index.exists(spark, root):
        _search_index.add_notes(spark, root, 0, read_site_docs(spark, table_path(tables_dir, "site_docs")))
    return _search_index.answer(spark, root, _queries(spark, tables_dir))


def search_snippets(spark, tables_dir):
    """Best-matching text window for every search hit."""
    res = search_results(spark, tables_dir)
    return _search.snippets(res, _queries(spark, tables_dir), _site.searchable(_pub(spark, tables_dir)))


def zero_result_queries(spark, tables_dir):
    """Search queries that found nothing, by normalized text."""
    return _search.zero_result_queries(_queries(spark, tables_dir), search_results(spark, tables_dir))


# --- stored jobs ---------------------------------------------------------------


# Fixed run time for the catalog's stored jobs, so reruns give equal tables.
CATALOG_RUN_TS = 1_762_732_800.0


def daily_weblog_job(spark, tables_dir, days=None, out_root: str | None = None):
    """The whole daily job over every day present; returns per-day counts."""
    out = out_root or new_work_dir(spark, "daily_weblog_job")
    return _daily.run(spark, lines(spark, tables_dir), out, days, DEFAULT, run_ts=CATALOG_RUN_TS)


def late_event_recovery(spark, tables_dir, out_root: str | None = None):
    """Move late events into the day they happened, in the stored tables, and recount every day."""
    return _late.recover(_classified_once(spark, tables_dir), out_root or new_work_dir(spark, "late_event_recovery"))


def _stored_days(spark, tables_dir, name, out_root):
    """The output folder of a finished daily run over all days, and its classified lines."""
    out = out_root or new_work_dir(spark, name)
    daily_weblog_job(spark, tables_dir, out_root=out)
    return out


def restated_reports(spark, tables_dir, out_root: str | None = None, site_folder: str | None = None):
    """Figures of all days that late events changed, as published and as restated; their reports are published again."""
    out = _stored_days(spark, tables_dir, "restated_reports", out_root)
    found = cut_lineage(_late.restate(_classified_once(spark, tables_dir), out, DEFAULT, CATALOG_RUN_TS))
    _publish.publish_files(spark, _daily.output_paths(out)["reports"], found.select("day").distinct(), site_folder or f"{out}/site")
    return found


def erase_users(spark, tables_dir, users=None, out_root: str | None = None):
    """Erase ``users`` from all stored days; by default, every tenth user asks for it (ids that end in 7)."""
    out = _stored_days(spark, tables_dir, "erase_users", out_root)
    if users is None:
        users = spark.read.parquet(_daily.output_paths(out)["silver"]).select("user_id").where(F.col("user_id").rlike(r"^u\d{7}7$"))
    return _erasure.erase_users(spark, out, users, DEFAULT, CATALOG_RUN_TS)


def rerun_day_overwrite(spark, tables_dir, rerun_days=None, out_root: str | None = None):
    """Run every day, rerun some days, and return the stored silver table."""
    out = out_root or new_work_dir(spark, "rerun_day_overwrite")
    ln = lines(spark, tables_dir)
    days = _daily._days(ln, None)
    _daily.run(spark, ln, out, days, DEFAULT, run_ts=CATALOG_RUN_TS)
    again = rerun_days if rerun_days is not None else sorted({days[0], days[len(days) // 2]})
    _daily.run(spark, ln, out, again, DEFAULT, run_ts=CATALOG_RUN_TS + 3600)
    return spark.read.parquet(_daily.output_paths(out)["silver"]).select(*CLEAN_COLUMNS)


def upsert_clean_events(spark, tables_dir, table: str | None = None):
    """Merge every landed file, in landing order, into a stored silver table."""
    table = table or new_work_dir(spark, "upsert_clean_events") + "/silver"
    _upsert.merge_landed(spark, table, lines(spark, tables_dir), DEFAULT, ingest_ts=CATALOG_RUN_TS)
    return spark.read.parquet(table).select(*CLEAN_COLUMNS)


def daily_report_markdown(spark, tables_dir, generated_at: str = "2025-11-17T00:00:00+00:00",
                          out_root: str = "output"):
    """One Markdown report per processing day; lines, events and sessions are worked out once and stored as steps."""
    cl = cut_lineage(classified(spark, tables_dir).drop("raw_line", *[f + "_raw" for f in cleaning.EVENT_FIELDS]))
    silver = cut_lineage(_silver(spark, tables_dir, cl=cl))
    s = cut_lineage(_sessions(spark, tables_dir, silver=silver))
    days_df = cl.select("day").distinct()
    paths = _daily.output_paths(out_root)
    return _report.report_markdown(
        days_df, metrics.daily_kpis(silver, s, days_df), metrics.top_paths_per_day(silver, DEFAULT.top_k),
        metrics.device_usage(silver), metrics.funnel(s, DEFAULT, by=["date"]),
        quality.coverage(quality.day_counts(cl, silver)), generated_at, "weblog_lines", paths["silver"], paths["sessions"])


def publish_report_docs(spark, tables_dir, site_folder: str | None = None):
    """The notes corpus after publishing every daily report into it; the reports are written as files, too."""
    prepare(spark)
    docs = read_site_docs(spark, table_path(tables_dir, "site_docs"))
    out = site_folder or new_work_dir(spark, "publish_report_docs")
    return publish_reports(docs, daily_report_markdown(spark, tables_dir), site_folder=out)


def publish_site(spark, tables_dir, root: str | None = None):
    """Publish every day's report, bring the stored site tables up to date, and list the site's pages."""
    prepare(spark)
    docs = cut_lineage(read_site_docs(spark, table_path(tables_dir, "site_docs")))
    reports = cut_lineage(daily_report_markdown(spark, tables_dir).select("day", "markdown"))
    return _publish.publish_site(spark, docs, reports, root or new_work_dir(spark, "publish_site"))


def doc_breadcrumbs(spark, tables_dir):
    """Folder trail of every published document, for breadcrumb navigation."""
    return _site.breadcrumbs(_pub(spark, tables_dir))


def folder_listings(spark, tables_dir):
    """Contents of every folder page in display order."""
    return _pages.folder_listings(_pub(spark, tables_dir))


def site_pages(spark, tables_dir):
    """Every page the site build emits, what produces it, and collisions."""
    pub = _stored_pub(spark, tables_dir)
    return _pages.site_pages(pub, _corpus.tags(pub), _site.alias_redirects(pub))


def local_graphs(spark, tables_dir, depth: int = 1):
    """The local graph of every published document."""
    pub = _stored_pub(spark, tables_dir)
    return _pages.local_graphs(cut_lineage(_edges(pub)), _slugs(pub), depth)
