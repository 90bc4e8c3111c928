"""Predefined queries that run the corpus operators on a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of
them (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
Vocabularies are loaded from the directory specified by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from loamflow.functions.columns import alias_columns
from loamflow.llm import (
    boilerplate,
    byte_bpe,
    language,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    vector_search,
)
from loamflow.llm.frames import sample_labelled_docs, text_or_empty

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
# Maximum number of labelled documents used to train each classifier.
MAX_LABELLED_ROWS = 20_000
# A false negative (keeping a toxic document) costs three times as much as a false positive.
MAX_TOXICITY = 0.25
# Target fraction of tokens per domain: high-quality text by language, and junk in any language.
TARGET_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.13, "junk": 0.03}
# Cap on per-document upsampling, even if an underrepresented domain then misses its target weight.
MAX_RATE = 10


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw documents table."""
    return _read_table(spark, folder, "documents")


def judge_toxicity(docs: DataFrame, folder: str) -> DataFrame:
    """Add ``p_junk``, ``p_toxic`` and a ``toxic`` flag using a classifier chain fitted on the labels table.

    Junk is predicted first because it garbles and repeats the words that identify toxic text.
    """
    spark = docs.sparkSession
    labels = _read_table(spark, folder, "labels").select(
        "doc_id", (1 - col("quality")).alias("junk"), "toxic"
    )
    chain = toxicity.fit_chain(
        documents(spark, folder), labels, ["junk", "toxic"], max_rows=MAX_LABELLED_ROWS
    )
    return toxicity.score_categories(docs, chain).withColumn(
        "toxic", col("p_toxic") > MAX_TOXICITY
    )


def fit_mixture(docs: DataFrame, folder: str) -> mixing.Mixture:
    """Fit a domain classifier on the labels table, then the sampling rates for ``docs`` to meet the target weights."""
    spark = docs.sparkSession
    labels = _read_table(spark, folder, "labels").select("doc_id", "quality").dropna()
    labelled_docs = sample_labelled_docs(
        documents(spark, folder), labels, MAX_LABELLED_ROWS
    )
    domain = when(col("quality") == 0, "junk").otherwise(col("lang"))
    model = mixing.fit_domain_model(
        labelled_docs.select("text", domain.alias("domain"))
    )
    return mixing.fit_rates(
        mixing.compute_domain_posteriors(docs, model),
        model.domains,
        TARGET_WEIGHTS,
        max_rate=MAX_RATE,
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte count, token count and truncation offset for the context window."""
    counts_df = token_counts.count_tokens(
        documents(spark, folder), WORD_TOKENIZER, limit=CONTEXT_TOKENS
    )
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    return counts_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        "over_limit",
        "chars_within_limit",
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the known-pattern spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    return secret_scan.scan_secrets(documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_by_kind(*pattern_kinds)), 256),
            spans=format_spans(col("secrets")),
        ),
        size(filter_by_kind(secret_scan.RANDOM_KIND)).cast("long").alias("n_random"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(documents(spark, folder))
    return components.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    return judge_toxicity(documents(spark, folder), folder).select(
        "doc_id", "toxic", "p_toxic", "p_junk"
    )


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded bytes."""
    encoded = byte_bpe.encode_texts(
        documents(spark, folder), BYTE_RANKS, round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def assess_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, similarity to documents labelled high quality, and filter result."""
    docs = documents(spark, folder).select("doc_id", "text")
    high_quality_ids = (
        _read_table(spark, folder, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    log_ratios = quality.fit_log_ratios(
        sample_labelled_docs(docs, high_quality_ids, MAX_LABELLED_ROWS), docs
    )
    return quality.assess_quality(docs, log_ratios).drop("text")


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, folder).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def remove_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and count the removed lines per document."""
    return boilerplate.remove_boilerplate(documents(spark, folder)).select(
        "doc_id", "text", "n_removed_lines"
    )


TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, position)
), judged AS (
    SELECT *, trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 5 AS is_removed FROM lines
)
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_removed), '') END AS text,
    count(*) FILTER (is_removed) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every twentieth embedding, excluding self-matches."""
    vectors = _read_table(spark, folder, "embeddings")
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(col("vec_id") % 20 == 0),
        k=20,
    )


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors and the sampling rate needed to meet the target weights."""
    docs = documents(spark, folder)
    rates_df = mixing.with_rates(docs, fit_mixture(docs, folder))
    return rates_df.select(
        "doc_id",
        "source",
        "n_tokens",
        "rate",
        "n_copies",
        to_json("posteriors").alias("posteriors"),
    )
