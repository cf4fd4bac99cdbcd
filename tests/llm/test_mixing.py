import random

import pytest
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm.mixing import Marginal, mix_sources, with_tokens_and_topic
from tests.llm import corpus
from tests.llm.corpus import table

DDL = "doc_id long, text string, source string, lang string, topic int, n_tokens long"
MARGINALS = [
    Marginal("source", {"web": 0.4, "absent": 0.3}, exponent=0),
    Marginal("lang", {"en": 3, "de": 2}),
    Marginal("topic", exponent=0.5),
]


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code", None], [10, 3, 3, 4])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        topic = rng.choices(range(3), [6, 3, 1 + 2 * (lang == "de")])[0]
        rows.append((doc_id, "", source, lang, topic, rng.randrange(200)))
    return table(spark, rows, DDL)


def shares(pdf, weights, column):
    token_counts = (pdf.n_tokens * weights).groupby(pdf[column].fillna("none")).sum()
    return (token_counts / token_counts.sum()).to_dict()


def test_expected_and_sampled_shares_match_target_marginals(docs):
    pdf = mix_sources(docs, MARGINALS, token_share=0.6).toPandas()
    topic_weights = pdf.groupby("topic").n_tokens.sum() ** 0.5
    targets = {
        "source": {"web": 0.4, "books": 0.2, "code": 0.2, "none": 0.2},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": (topic_weights / topic_weights.sum()).to_dict(),
    }
    assert pdf.probability.max() == 1
    for weights, tolerance in [(pdf.probability, 1e-4), (pdf.selected, 0.015)]:
        token_share = (pdf.n_tokens * weights).sum() / pdf.n_tokens.sum()
        assert token_share == pytest.approx(0.6, abs=tolerance)
        for column, target in targets.items():
            assert shares(pdf, weights, column) == pytest.approx(target, abs=tolerance)


def test_distributed_and_local_fitting_select_same_sample(docs):
    local_pdf, distributed_pdf = (
        mix_sources(
            docs.repartition(n_partitions),
            MARGINALS,
            0.6,
            max_sweeps=3,
            max_local_cells=cell_limit,
        )
        .toPandas()
        .sort_values("doc_id")
        for n_partitions, cell_limit in [(2, 1000), (5, 3)]
    )
    assert distributed_pdf.probability.tolist() == pytest.approx(
        local_pdf.probability.tolist()
    )
    assert distributed_pdf.selected.tolist() == local_pdf.selected.tolist()


def test_undersized_source_is_fully_selected_and_zero_share_source_is_excluded(docs):
    marginals = [Marginal("source", {"books": 0.9, "code": 0})]
    pdf = mix_sources(docs, marginals, token_share=0.5).toPandas()
    assert pdf.selected[pdf.source == "books"].all()
    assert not pdf.selected[pdf.source == "code"].any()
    expected_share = (pdf.n_tokens * pdf.probability).sum() / pdf.n_tokens.sum()
    assert expected_share == pytest.approx(0.5, abs=1e-3)


def test_handles_edge_case_rows(spark):
    rows = [
        (None,) * 6,
        (1, "a", "x", "en", 1, -5),
        *[(2, "b", "web", "en", 0, 10)] * 4,
    ]
    docs = corpus.with_clashing_columns(table(spark, rows, DDL)).withColumn(
        "selected", F.lit(7)
    )
    result = mix_sources(docs, MARGINALS, 0.5).collect()
    corpus.assert_clashing_columns_unchanged(result)
    assert sorted(row.probability for row in result) == pytest.approx(
        [0, 0, 0.5, 0.5, 0.5, 0.5]
    )
    assert len({row.selected for row in result if row.doc_id == 2}) == 1
    assert mix_sources(table(spark, [], DDL), MARGINALS, 0.5).collect() == []
    with pytest.raises(InputError):
        mix_sources(docs, MARGINALS, 1.5)


def test_assigns_topic_by_keyword(spark):
    texts = [
        "Harbour ships in the harbour",
        "a a a harbour",
        "a b c",
        None,
        "é " * 200_000,
    ]
    result = with_tokens_and_topic(table(spark, list(enumerate(texts))), 1000).orderBy(
        "doc_id"
    )
    token_counts, topics = zip(*result.select("n_tokens", "topic").collect())
    assert token_counts == (5, 4, 3, 0, 200_000)
    assert topics[0] == topics[1] is not None and topics[2:] == (None, None, None)
