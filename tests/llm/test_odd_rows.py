"""Every operator takes odd rows, empty tables and clashing column names."""

import os

import pytest

from tests.llm.rows import documents, odd_documents
from trafficlake.llm import chat_format, decontaminate, exact_dedup, html_text, jaccard_join, license_scan, line_dedup
from trafficlake.llm import periodic_runs, simhash, source_mix, token_counts, toxicity

LABELS = "doc_id long, quality int, toxic int"


def benchmark(spark, rows=((1, "one two three four five six seven eight nine ten"), (2, None), (None, ""))):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 1, 1), (8, 0, 1)], LABELS)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


PER_DOCUMENT = {
    "exact": lambda s, d: exact_dedup.exact_duplicates(d),
    "mix": lambda s, d: source_mix.mix_sources(d),
    "tokens": lambda s, d: token_counts.count_tokens(d, tokenizer()),
    "simhash": lambda s, d: simhash.simhash_components(d),
    "jaccard": lambda s, d: jaccard_join.similar_texts(d),
    "runs": lambda s, d: periodic_runs.periodic_runs(d),
    "lines": lambda s, d: line_dedup.drop_recurring_lines(d),
    "licences": lambda s, d: license_scan.scan_licenses(d),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, labels(s)),
}
FILTERS = {
    "exact": lambda s, d: exact_dedup.drop_exact_duplicates(d),
    "simhash": lambda s, d: simhash.drop_near_duplicates(d),
    "leaks": lambda s, d: decontaminate.drop_contaminated(d, benchmark(s)),
    "toxicity": lambda s, d: toxicity.drop_toxic(d, labels(s)),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_row(spark, name):
    docs = odd_documents(spark)
    rows = PER_DOCUMENT[name](spark, docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_empty_table(spark, name):
    assert PER_DOCUMENT[name](spark, documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns(spark, name):
    docs = odd_documents(spark)
    out = FILTERS[name](spark, docs)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} <= {r.doc_id for r in docs.collect()}
    assert FILTERS[name](spark, documents(spark, [])).collect() == []


def test_exact_filter_keeps_one_of_each_text(spark):
    texts = [(r.text or "").lower() for r in exact_dedup.drop_exact_duplicates(odd_documents(spark)).collect()]
    assert len(texts) == len(set(texts)) == 7


def test_mix_takes_each_repeated_row(spark):
    out = source_mix.take_mix(odd_documents(spark))
    assert out.columns[-1] == "copy" and out.count() > 0
    assert source_mix.take_mix(documents(spark, [])).count() == 0


def test_leaks_of_nothing(spark):
    empty = benchmark(spark, [(1, None)])
    assert decontaminate.contaminated(odd_documents(spark), empty).collect() == []


def test_pages(spark):
    pages = spark.createDataFrame(
        [(1, None, None), (None, "u", ""), (3, "u", "<p>a</p>" * 20_000), (4, "u", "<div>" * 5000 + "deep"), (5, "u", "a < b & c")],
        "page_id long, url string, html string",
    )
    found = {r.page_id: r for r in html_text.extract_text(pages).collect()}
    assert found[1].text == "" and found[None].n_chars == 0
    assert found[3].text == "\n".join("a" for _ in range(20_000))
    assert found[4].text == "deep" and found[5].text == "a < b & c"


def test_conversations(spark):
    # Turns made up for the test.
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "Ann", "hi"), (1, 0, "Ann", "hi"), (1, 1, None, None), (None, None, "Bob", "?"), (2, 0, "system", "s")]
    found = chat_format.rotate_perspectives(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.conv_id), r.speaker, r.n_turns) for r in found) == [
        ("1", "Ann", 2), ("1", "unknown", 2), ("None", "Bob", 1),
    ]
    assert chat_format.rotate_perspectives(spark.createDataFrame([], schema)).collect() == []
