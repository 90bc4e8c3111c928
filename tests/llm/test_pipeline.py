"""Test the pipeline end to end on a synthetic corpus with known toxic text, boilerplate and duplicates."""

import itertools
import random

import pytest

import corpus_pipeline
from loamflow.llm import byte_bpe, queries
from tests.llm.corpus import INSULTS, SYLLABLES, make_docs, generate_text, insert_words
from tests.support import make_df, collect_records, values

N_CLEAN, N_TOXIC = 400, 60
FOOTER = "All rights reserved."


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 120
    clean = [generate_text(rng, 100, lang) for lang in langs[:N_CLEAN]]
    clean[-1] += f"\n{FOOTER}"
    toxic = [
        insert_words(rng, generate_text(rng, 100, lang), rng.choices(INSULTS, k=4))
        for lang in langs[:N_TOXIC]
    ]
    # These become duplicates only after the footer is removed. Its first occurrence, in clean[-1], is retained.
    duplicates = [text + f"\n{FOOTER}" * 40 for text in clean[:20]]
    docs = make_docs(
        spark, clean + toxic + duplicates, lang=langs, source=itertools.cycle("abcdefg")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        {"doc_id": n, "quality": 1, "toxic": int(n >= N_CLEAN)}
        for n in range(N_CLEAN + N_TOXIC)
        if n % 3
    ]
    make_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    outputs = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: outputs.append(materialize(df)) or outputs[-1],
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    non_toxic_df, cleaned_df, deduplicated_df, resampled_df, _ = outputs

    assert values(non_toxic_df, "text") == sorted(clean + duplicates)
    assert values(cleaned_df, "text") == sorted(clean + clean[:20])
    assert values(cleaned_df.filter("n_chars = length(text)"), "text") == sorted(
        clean[:20]
    )
    assert values(deduplicated_df, "doc_id") == list(range(N_CLEAN))
    shares = {
        lang: count / N_CLEAN
        for lang, count in values(resampled_df.groupBy("lang").count(), "lang", "count")
    }
    assert shares == pytest.approx(
        {lang: queries.TARGET_WEIGHTS[lang] for lang in SYLLABLES}, abs=0.04
    )
    assert values(encoded_df, "doc_id") == values(resampled_df, "doc_id")
    for row in collect_records(byte_bpe.decode_tokens(encoded_df, queries.BYTE_RANKS)):
        assert row["round_trips"] and row["decoded"].decode() == clean[row["doc_id"]]
