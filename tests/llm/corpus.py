"""Small test corpora. All text is synthetic, including the insults and the corrupted text."""

import itertools
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung lich ach ver keit tz pf ge ü ä".split(),
    "fr": "eau oi ment eux é è aux elle ier que ç vi".split(),
    "es": "ción os as ado ñ rr ll ez ue ja bo ó".split(),
}
INSULTS = ["numbskull", "blockhead", "dunce", "nitwit"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !?",
    "twice twice twice twice twice twice\ntwice\n\ntwice\n",
    "IT'S we'll İstanbul ΟΔΟΣ straße ẹ́ a  b \x1c\x00",
    "日本語のテキスト、空白なし。😀👩‍👩‍👧 각",
    "<|endoftext|> a!<|startoftext|><|endoftext|>'s <|ENDOFTEXT|>",
]


def generate_text(rng: random.Random, n_words: int = 80, lang: str = "en") -> str:
    """Generate text in a synthetic language where short words are much more frequent than long ones."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(n_words)
    )


def insert_words(rng: random.Random, text: str, extra_words: Iterable[str]) -> str:
    words = text.split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def garble_text(text: str) -> str:
    return " ".join(
        word + suffix
        for word, suffix in zip(
            text.upper().split(), itertools.cycle(["!!", " |", "$$$"])
        )
    )


def make_docs(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with ids starting at 0 unless ``columns`` provides ``doc_id``."""
    columns = {"doc_id": itertools.count(), "text": texts} | columns
    return make_df(
        spark,
        [dict(zip(columns, row)) for row in zip(*columns.values())],
        DOCUMENT_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add unorderable map columns whose names collide with an operator's internal columns."""
    return df.select(
        "*",
        *(create_map(lit(1), lit(name)).alias(name) for name in (*names, "a.b", "c`d"))
    )
