"""Column expressions on small hand-built rows, including odd ones, and the join-based
paths used when a reference table is too large to inline."""

from __future__ import annotations

from pyspark.sql import functions as F

from paperflow.functions import fields, text
from paperflow.operators.enrich import StopWords, Taxonomy, enrich
from paperflow.schemas import ENTRY_SCHEMA, PAPER_COLUMNS

PAGE_CASES = [
    ("12 pages, 3 figures", 12), ("12pages", 12), (" 7\n pages", 7), ("007 pages", 7), ("+4 pages", 4),
    ("0 pages", 0), ("-3 pages", -3), ("2021", 2021), ("12 Pages", -1), ("1 page", -1),
    ("Accepted, 12 pages", -1), ("10+5 pages", -1), ("12.5 pages", -1), ("1e2 pages", -1),
    ("0x10 pages", -1), ("pages", -1), ("", -1), (None, -1), ("1_0 pages", -1),
    ("12 pages", -1), ("99999999999 pages", -1), ("12 \x0b\x0c pages later", 12),
]


def test_page_count(spark):
    df = spark.createDataFrame([(c,) for c, _ in PAGE_CASES], "comment string")
    got = [r[0] for r in df.select(fields.page_count("comment")).collect()]
    assert got == [want for _, want in PAGE_CASES]


FIGURE_CASES = [
    ("12 pages, 3 figures", 3), ("12 pages,3figures", 3), ("pages, -2 figure", -2),
    ("12 pages, many figures, 3 figures", None), ("12 pages, 3 Figures", None), ("3 figures", None),
    (None, None), ("12 pages, 99999999999 figures", None), ("a pages, 4 figure pages, 5 figure", 4),
]


def test_figure_count(spark):
    df = spark.createDataFrame([(c,) for c, _ in FIGURE_CASES], "comment string")
    got = [r[0] for r in df.select(fields.figure_count("comment")).collect()]
    assert got == [want for _, want in FIGURE_CASES]


DATE_CASES = [
    ("2021-01-04T09:00:00Z", (2021, 1, 4)), ("1999-01-01T23:30:00-05:00", (1999, 1, 1)),
    ("2020-02-29", (2020, 2, 29)), ("2021/06-28T09:36:49Z", (None, None, None)),
    ("2021-13-45T00:00:00Z", (2021, 13, 45)), ("2021-01-99999999999T", (None, None, None)),
    ("2021-01", (None, None, None)), (None, (None, None, None)), ("2021-01-04\n", (None, None, None)),
]


def test_published_parts(spark):
    df = spark.createDataFrame([(c,) for c, _ in DATE_CASES], "published string")
    got = [tuple(r) for r in df.select(*fields.published_parts("published")).collect()]
    assert got == [want for _, want in DATE_CASES]


def test_ids_versions_and_instants(spark):
    df = spark.createDataFrame([
        ("http://x.org/abs/2101.00001v1",), ("http://x.org/abs/hep-th/9901001v2",), ("plain-id",),
        ("http://x.org/abs/a/abs/b12",), (None,)], "id string")
    rows = df.select(fields.paper_key("id").alias("k")).select(
        "k", fields.base_id("k").alias("b"), fields.version_number("k").alias("v")).collect()
    assert [tuple(r) for r in rows] == [("2101.00001v1", "2101.00001", 1), ("hep-th/9901001v2", "hep-th/9901001", 2),
                                        ("plain-id", "plain-id", None), ("b12", "b12", None), (None, None, None)]
    t = spark.createDataFrame([("2016-04-14T07:09:37-05:00",), ("2016-04-14T12:09:37Z",), ("2021/06-28T09:36:49Z",)],
                              "s string").select(F.unix_seconds(fields.iso_instant("s"))).collect()
    assert t[0][0] == t[1][0] and t[2][0] is None


def test_categories_and_labels(spark):
    tags = [
        [("cs.LG", "x"), ("stat.ML", "x"), ("68T05", "x")],
        [("hep-th", "x"), (None, "x"), ("", "x"), ("gr-qc", "x")],
        [("68T05", None), ("cs.DB", None)],
        [("cs.ZZ", None), ("I.2.6", None)],
        [],
        [("CS.LG", None), ("cs.LG", None), ("cs.LG", None)],
    ]
    schema = "tags array<struct<term:string,scheme:string>>"
    df = spark.createDataFrame([(t,) for t in tags], schema)
    tax = spark.createDataFrame([("cs", "Computer Science"), ("cs.LG", "Machine Learning"), ("cs.DB", "Databases"),
                                 ("stat.ML", "Machine Learning"), ("hep-th", "High Energy Physics - Theory"),
                                 ("gr-qc", "General Relativity"), ("68T05", "Never used")], "code string, label string")
    taxonomy = Taxonomy(tax)
    staged = df.withColumn("categories", fields.category_codes("tags")).withColumn(
        "main_category", fields.main_category("categories"))
    out = staged.select("categories", "main_category",
                        taxonomy.main_label(F.col("main_category")).alias("main_label"),
                        taxonomy.labels(F.col("categories")).alias("labels"))
    assert [tuple(r) for r in out.collect()] == [
        (["cs.LG", "stat.ML", "68T05"], "cs", "Computer Science", ["Machine Learning", "Machine Learning"]),
        (["hep-th", "gr-qc"], "hep-th", "High Energy Physics - Theory",
         ["High Energy Physics - Theory", "General Relativity"]),
        (["68T05", "cs.DB"], "68T05", "Never used", ["Databases"]),
        (["cs.ZZ", "I.2.6"], "cs", "Computer Science", []),
        ([], "Other", "Other", []),
        (["CS.LG", "cs.LG", "cs.LG"], "CS", "Other", ["Machine Learning", "Machine Learning"]),
    ]


def _entries(spark):
    # Made-up entries with odd values: nulls, repeated rows, odd white space.
    rows = [
        ("http://x.org/abs/2101.00001v1", "The sparse graph of the web", "The web is a sparse graph, and the end",
         "2021-01-04T09:00:00Z", "2021-01-04T09:00:00Z", ["A. One", "B. Two"], "12 pages, 3 figures",
         [("cs.LG", None), ("stat.ML", None)], "backfill", None),
        ("http://x.org/abs/2101.00001v1", "The sparse graph of the web", "The web is a sparse graph, and the end",
         "2021-01-04T09:00:00Z", "2021-01-04T09:00:00Z", ["A. One", "B. Two"], "12 pages, 3 figures",
         [("cs.LG", None), ("stat.ML", None)], "backfill", None),
        ("http://x.org/abs/2101.00005v1", "x y z", "y x\tz", None, "2021-01-06T00:00:00Z", None, None,
         [], "live", None),
        ("http://x.org/abs/2101.00006v2", None, None, "2021/06-28T09:36:49Z", "later", [], "2021",
         [("68T05", None)], "live", None),
    ]
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def test_enrich_paths_agree_and_keep_rows(spark):
    tax = spark.createDataFrame([("cs", "Computer Science"), ("cs.LG", "Machine Learning"),
                                 ("stat.ML", "Machine Learning")], "code string, label string")
    stops = spark.createDataFrame([("the",), ("and",), ("a",)], "word string")
    e = _entries(spark)
    inline = enrich(e, Taxonomy(tax), StopWords(stops))
    joined = enrich(e, Taxonomy(tax, limit=0), StopWords(stops, limit=0))
    assert not Taxonomy(tax, limit=0).inlined and not StopWords(stops, limit=0).inlined
    a = sorted(tuple(r) for r in inline.select(*PAPER_COLUMNS).collect())
    b = sorted(tuple(r) for r in joined.select(*PAPER_COLUMNS).collect())
    assert a == b and len(a) == 4
    by_key = {r.key: r for r in inline.collect()}
    first = by_key["2101.00001v1"]
    assert first.keywords == ["The", "sparse", "web"]
    assert first.human_readable_categories == ["Machine Learning", "Machine Learning"]
    assert first.page_num == 12 and first.isVersionOne is True and first.first_author == "A. One"
    odd = by_key["2101.00005v1"]
    assert odd.keywords == ["x", "y", "z"] and odd.main_category == "Other" and odd.categories == []
    assert odd.isVersionOne is None and odd.published_year is None and odd.first_author is None
    last = by_key["2101.00006v2"]
    assert last.keywords == [] and last.page_num == 2021 and last.human_readable_categories == []
    assert last.main_category == "68T05" and last.human_readable_main_category == "Other"


def test_tokens_and_names(spark):
    df = spark.createDataFrame([("  Jane   Doe\t",), (" ",), (None,), ("A. B.  C",)], "n string")
    got = [tuple(r) for r in df.select(text.normalise_name("n"), text.canonical_name("n")).collect()]
    assert got == [("Jane Doe", "jane doe"), (None, None), (None, None), ("A. B. C", "a. b. c")]
    s = spark.createDataFrame([("Graph-based  LEARNING, of 2Détés!",)], "t string")
    assert s.select(text.search_tokens("t")).first()[0] == ["graph", "based", "learning", "of", "2détés"]
