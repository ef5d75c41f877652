from pyspark.sql import functions as F

from helpers import assert_same_rows, data_root, normalized
from test_reports import edge_events
from pagepulse.operators import pages as PG
from pagepulse.plans import tables as P
from pagepulse.session import new_run_dir
from pagepulse.sources import keyed


def _seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_edge_upserts(spark):
    ev = edge_events(spark)
    seqs = {}
    for table in PG.TABLES:
        root = new_run_dir(spark, table.name)
        PG.upsert(ev, table, root)
        seqs[table.name] = _seqs(PG.read_table(spark, table, root))
    assert seqs["pages_by_domain"] == [1, 2, 3, 5, 6, 8, 9, 10]
    assert seqs["pages_by_user"] == [1, 2, 3, 5, 7, 8, 10]
    assert seqs["pages_by_timestamp"] == [1, 2, 3, 5, 6, 7, 8, 9, 10]


def test_edge_lookups(spark):
    ev = edge_events(spark)
    roots = {}
    for table in PG.TABLES:
        roots[table.name] = new_run_dir(spark, table.name)
        PG.upsert(ev, table, roots[table.name])
    dom, usr, ts = roots["pages_by_domain"], roots["pages_by_user"], roots["pages_by_timestamp"]
    assert sorted(r.domain for r in PG.distinct_domains(spark, dom).collect()) == ["a", "b", "c"]
    assert sorted(r.page_id for r in PG.user_page_ids(spark, usr, 30).collect()) == [5, 6]
    assert PG.user_page_ids(spark, usr, 999).count() == 0
    assert PG.domain_page_count(spark, dom, "a").first().page_count == 4
    assert PG.domain_page_count(spark, dom, "zzz").collect()[0].page_count == 0
    assert PG.page_by_id(spark, dom, 2).first().title == "Start"
    assert PG.page_by_id(spark, dom, 5).first().title == "New"
    assert PG.page_by_id(spark, dom, 99).count() == 0
    got = sorted((r.user_id, r.name, r.page_count) for r in PG.user_page_counts(spark, ts, "2024-01-01", "2024-01-01").collect())
    assert got == [(10, "u10", 3), (20, "u20", 2)]


def test_empty_table_reads_empty(spark):
    root = new_run_dir(spark, "never_written")
    assert PG.read_table(spark, PG.BY_DOMAIN, root).count() == 0
    assert PG.domain_page_count(spark, root, "a").first().page_count == 0


def test_upsert_twice_changes_nothing(spark):
    ev = edge_events(spark)
    root = new_run_dir(spark, "twice")
    PG.upsert(ev, PG.BY_DOMAIN, root)
    once = normalized(PG.read_table(spark, PG.BY_DOMAIN, root).collect())
    PG.upsert(ev, PG.BY_DOMAIN, root)
    assert normalized(PG.read_table(spark, PG.BY_DOMAIN, root).collect()) == once


def test_reading_does_not_rely_on_how_a_batch_was_written(spark):
    root = new_run_dir(spark, "raw_batch")
    rows = PG.table_rows(edge_events(spark), PG.BY_DOMAIN)
    keyed.append_batch(rows.unionByName(rows), root, keyed.new_batch_id())
    assert _seqs(PG.read_table(spark, PG.BY_DOMAIN, root)) == [1, 2, 3, 5, 6, 8, 9, 10]


def test_key_filter_reaches_scan(spark):
    ev = edge_events(spark)
    root = new_run_dir(spark, "pushdown")
    PG.upsert(ev, PG.BY_DOMAIN, root)
    plan = PG.read_table(spark, PG.BY_DOMAIN, root, F.col("domain") == "a")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(domain), EqualTo(domain,a)]" in plan


def test_event_date_prunes_folders(spark):
    ev = edge_events(spark)
    root = new_run_dir(spark, "prune")
    PG.upsert(ev, PG.BY_TIMESTAMP, root)
    df = PG.user_page_counts(spark, root, "2024-01-02", "2024-01-02")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert sorted(r.user_id for r in df.collect()) == [30]


def test_upserts_match_sql(spark):
    root = data_root()
    assert_same_rows(P.run_upsert_pages_by_domain(spark, root), P.UPSERT_PAGES_BY_DOMAIN_SQL)
    assert_same_rows(P.run_upsert_pages_by_user(spark, root), P.UPSERT_PAGES_BY_USER_SQL)
    assert_same_rows(P.run_upsert_pages_by_timestamp(spark, root), P.UPSERT_PAGES_BY_TIMESTAMP_SQL)


def test_lookups_match_sql(spark):
    root = data_root()
    assert_same_rows(P.run_distinct_domains(spark, root), P.DISTINCT_DOMAINS_SQL)
    assert_same_rows(P.run_user_page_ids(spark, root), P.USER_PAGE_IDS_SQL)
    assert_same_rows(P.run_domain_page_count(spark, root), P.DOMAIN_PAGE_COUNT_SQL)
    assert_same_rows(P.run_domain_page_counts(spark, root), P.DOMAIN_PAGE_COUNTS_SQL)
    assert_same_rows(P.run_page_by_id(spark, root), P.PAGE_BY_ID_SQL)
    assert_same_rows(P.run_user_page_counts(spark, root), P.USER_PAGE_COUNTS_SQL)
    assert_same_rows(P.run_page_key_conflicts(spark, root), P.PAGE_KEY_CONFLICTS_SQL)


def test_merge_batches_equals_whole_upsert(spark):
    root = data_root()
    merged = P.run_merge_page_table_batches(spark, root)
    assert_same_rows(merged, P.UPSERT_PAGES_BY_DOMAIN_SQL)


def test_page_table_changes_against_two_upserts(spark):
    root = data_root()
    ev = P.read_page_creations(spark, root)
    a, b = P.seq_cut_points(ev, [0.5, 0.6])
    got = normalized(P.run_page_table_changes(spark, root, a, b).collect())
    before = PG.latest_per_key(ev.where(F.col("seq") < a).select("page_id", "domain", "seq"), ["page_id", "domain"], ["seq"])
    after = PG.latest_per_key(ev.where(F.col("seq") < b).select("page_id", "domain", "seq"), ["page_id", "domain"], ["seq"])
    brute = (
        after.alias("n").join(before.alias("o"), ["page_id", "domain"], "left")
        .where(F.col("o.seq").isNull() | (F.col("o.seq") != F.col("n.seq")))
        .select("page_id", "domain",
                F.when(F.col("o.seq").isNull(), "insert").otherwise("replace").alias("change"),
                F.col("o.seq").alias("old_seq"), F.col("n.seq").alias("new_seq"))
    )
    assert got == normalized(brute.collect())
    assert len(got) > 0


def test_user_page_list_chunks_match_sql(spark):
    assert_same_rows(P.run_user_page_list_chunks(spark, data_root()), P.USER_PAGE_LIST_CHUNKS_SQL)


def test_small_chunks_concatenate_to_the_user_pages(spark):
    root = data_root()
    chunks = P.run_user_page_list_chunks(spark, root, chunk_size=7).where(F.col("user_id") == 1001).orderBy("chunk").collect()
    assert all(r.pages <= 7 for r in chunks)
    joined = [p for r in chunks for p in r.page_ids]
    assert joined == sorted(r.page_id for r in P.run_user_page_ids(spark, root, 1001).collect())
    assert [r.chunk for r in chunks] == list(range(len(chunks)))
