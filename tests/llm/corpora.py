"""Small test corpora. All words and texts are synthetic, and the edge cases are intentional."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an wh ing tion ou ly".split(),
    "de": "sch ung ein ich keit ge be tz ü en".split(),
    "nl": "sch ij oe aa heid ge be lijk uu en".split(),
    "fr": "é eau eux que ment ou ai oi è tion".split(),
    "es": "ción ado os as que mente ñ ue ll í".split(),
    "fi": "ää kk ssa lla nen uo yy ko ta ja".split(),
}

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "x",
    "  Two  Words\n\n",
    "İstanbul ÉCOLE ẞ ǅ é  no break em\x85next \x00 nul \x1c\x1f",
    "日本語のテキスト、句読点。🙂🙂 한국어 عربى",
    "don't 'll I'M 12345 3.14 a--b ...!? \r\n\tindented   \n  trailing  ",
]

# Names that collide, case-insensitively, with the operators' internal columns.
CONFLICTING_COLUMNS = [
    *"id Size count row lot group point node vector words document shard head key a b".split(),
    *"score component_id signature attempts new sums rank part with.dot".split(),
]


def word(rng: random.Random, language: str = "en") -> str:
    return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    return " ".join(word(rng, language) for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("clash").alias(name) for name in CONFLICTING_COLUMNS])


def make_texts_df(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(rows, "doc_id long, text string"))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
