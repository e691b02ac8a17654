"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er an re on at en nd ti es or ing ed st wh ou".split(),
    "de": "sch ein ung ich ver ge keit ä ö ü ß pf tz ach ie zu".split(),
    "fr": "eau oi é è ê ç ment que eux ier elle ou ai ch le on".split(),
    "es": "ción ñ ll rr os as ado í ó mente ja ez ue ci ra do".split(),
}

Rows = list[tuple[int | None, str | None]]


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate a sequence of random pseudo-words that is unlikely to repeat."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)


def make_duplicate_rows(seed: int) -> Rows:
    """Build rows with exact and near duplicates, shared passages, repetitive and tiny texts."""
    rng = random.Random(seed)
    passage = random_text(rng, 60)
    accented = random_text(rng, 70, "fr")
    texts = [
        random_text(rng, rng.randint(1, 200), rng.choice(list(SYLLABLES)))
        for _ in range(30)
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 40))} {passage} {random_text(rng, 9)}"
        for _ in range(25)
    ]
    texts += [
        replace_random_words(rng, texts[-1], 1),
        texts[3],
        texts[3],
        texts[4].replace(" ", "\t\n "),
    ]
    texts += [f"é{accented}é", f"è{accented}ê", f"😀{accented}😁", f"🙂{accented}😂"]
    texts += [
        f"{passage} {random_text(rng, 5)} {passage}",
        "a " * 300,
        "b" * 500,
        "ab" * 51,
        "x" * 100,
    ]
    texts += [
        None,
        "",
        " \n\t ",
        "one",
        "nul\0byte",
        "no break",
        passage[:99],
        passage[:100],
    ]
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-50, 10**6), len(texts)), texts))


def make_edge_case_rows() -> Rows:
    """Build rows with null and duplicate ids, fully duplicated rows, and a very long text."""
    rng = random.Random(7)
    first_text = random_text(rng, 80)
    second_text = random_text(rng, 90)
    long_text = random_text(rng, 200_000)
    return [
        (1, first_text),
        (1, first_text),
        (1, second_text),
        (None, second_text),
        (None, None),
        (None, random_text(rng, 50)),
        (2, f"{long_text} {first_text}"),
        (3, ""),
    ]


def sort_rows(rows: Rows) -> Rows:
    """Sort rows into document order: by id with nulls last, then by text bytes."""
    return sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    )


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_clashing_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    names = ["key", "start", "spans", "given_0", "bucket", "odd.name", *output_columns]
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))
