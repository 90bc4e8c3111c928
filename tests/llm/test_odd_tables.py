"""Test every text operator and pipeline stage on nulls, duplicates, empty tables and column name collisions."""

import itertools
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from loamflow.llm import (
    boilerplate,
    byte_bpe,
    language,
    mixing,
    quality,
    queries,
    secret_scan,
    simhash,
    token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df

INTERNAL_COLUMN_NAMES = """Row_Key key removed position line line_hash fingerprint component_id N_TOKENS token_ids decoded
    secrets kept score lang_pred language digest p_toxic toxic quality truth posteriors rate n_copies copy
    n_removed_lines""".split()

# Each operator is keyed by one of the columns it adds.
OPERATORS = {
    "n_tokens": lambda docs, _: token_counts.count_tokens(docs, queries.WORD_TOKENIZER),
    "secrets": lambda docs, _: secret_scan.scan_secrets(docs),
    "component_fingerprint": lambda docs, _: simhash.find_near_duplicates(docs),
    "p_toxic": queries.judge_toxicity,
    "token_ids": lambda docs, _: byte_bpe.encode_texts(
        docs, queries.BYTE_RANKS, round_trip=True
    ),
    "kept": lambda docs, _: quality.assess_quality(
        docs, quality.fit_log_ratios(docs, docs)
    ),
    "lang_pred": lambda docs, _: language.identify_language(
        docs, language.fit_language_model(docs)
    ),
    "n_removed_lines": lambda docs, _: boilerplate.remove_boilerplate(
        docs, min_sites=2
    ),
    "n_copies": lambda docs, folder: mixing.with_rates(
        docs, queries.fit_mixture(docs, folder)
    ),
}
STAGES = dict(corpus_pipeline.STAGES)
TABLES = ("odd", "all null", "empty")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Map each table name to its documents (with conflicting columns added) and its data folder."""
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 40_000), "y" * 100_000]
    metadata = {
        "lang": itertools.cycle(["en", None, "de"]),
        "source": itertools.cycle(["a", "b", None, ""]),
    }
    edge_case_df = make_docs(spark, texts, **metadata)
    invalid_utf8_df = edge_case_df.filter("doc_id = 3").withColumn(
        "text", expr("string(X'61FF20C3')")
    )
    edge_case_df = (
        edge_case_df.union(edge_case_df)
        .union(make_docs(spark, EDGE_CASE_TEXTS, doc_id=itertools.repeat(None)))
        .union(invalid_utf8_df)
    )
    labels = [
        {
            "doc_id": n % 12 or None,
            "quality": [1, 0, None][n % 3],
            "toxic": [0, 0, 1, None][n % 4],
        }
        for n in range(15)
    ]
    cases = (
        (edge_case_df, labels),
        (make_docs(spark, [None], doc_id=[None]), [{}]),
        (edge_case_df.limit(0), []),
    )
    inputs = {}
    for name, (docs, case_labels) in zip(TABLES, cases):
        folder = tmp_path_factory.mktemp("corpus")
        docs.coalesce(2).write.parquet(f"{folder}/documents.parquet")
        make_df(
            spark, case_labels, "doc_id long, quality int, toxic int"
        ).write.parquet(f"{folder}/labels.parquet")
        inputs[name] = add_conflicting_columns(
            queries.documents(spark, str(folder)), *INTERNAL_COLUMN_NAMES
        ), str(folder)
    return inputs


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Map each selected case to a future. Cases run concurrently because small jobs leave most cores idle."""

    def run_case(name: str, table: str):
        return (
            OPERATORS[name](*tables[table])
            if name in OPERATORS
            else STAGES[name](spark, *tables[table])
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["table"]): pool.submit(run_case, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("table", TABLES)
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_non_null_result_for_every_row(tables, results, name, table):
    result = results[name, table].result()
    source = tables[table][0].toArrow()
    assert sorted(result["doc_id"].to_pylist(), key=str) == sorted(
        source["doc_id"].to_pylist(), key=str
    )
    assert result[name].null_count == 0 and result[name].type != source["a.b"].type
    output_columns = [column.lower() for column in result.column_names]
    assert len(set(output_columns)) == len(output_columns)
    assert name == "component_fingerprint" or {
        column.lower() for column in source.column_names
    } <= set(output_columns)


@pytest.mark.parametrize("table", TABLES)
@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_input_documents_with_expected_schema(
    spark, tables, results, name, table
):
    result = results[name, table].result()
    source = queries.documents(spark, tables[table][1]).toArrow()
    assert set(result["doc_id"].to_pylist()) <= set(source["doc_id"].to_pylist())
    assert bool(len(result)) == bool(len(source))
    assert name == "byte_bpe" or (result.column_names, result.schema.types) == (
        source.column_names,
        source.schema.types,
    )
