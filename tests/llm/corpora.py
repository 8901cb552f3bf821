"""Small synthetic test corpora, generated from random syllables."""

import random
from collections.abc import Iterable
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": ["th", "er", "ing", "an", "st", "ou", "wh"],
    "south": ["ción", "ña", "os", "que", "ll", "ar", "í"],
    "east": ["ко", "ст", "на", "ви", "ж", "ель", "про"],
}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row size score order part block count rank length start node version label cell data kept "
    "scan taken shard partition payload digest notices first"
).split()


def words(count: int, seed: object, language: str = "north") -> list[str]:
    """Generate random words in one of the synthetic languages."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def random_text(word_count: int, seed: object, language: str = "north") -> str:
    """Generate a text of ``word_count`` random words."""
    return " ".join(words(word_count, seed, language))


def replace_random_words(text: str, count: int, seed: object) -> str:
    """Replace ``count`` randomly chosen words in the text."""
    tokens = text.split()
    for index in random.Random(str(seed)).sample(range(len(tokens)), count):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns set to "mine" whose names collide with operator columns or contain a dot."""
    names = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def brute_force_clusters(sets: dict[int, set], threshold: float) -> Iterable[tuple]:
    """Compare all pairs and yield (ID, minimum ID in cluster, degree, max Jaccard similarity)."""
    neighbors = {doc_id: {} for doc_id in sets}
    for doc_id, other_id in permutations(sets, 2):
        overlap = len(sets[doc_id] & sets[other_id])
        similarity = overlap / max(1, len(sets[doc_id]) + len(sets[other_id]) - overlap)
        if similarity >= threshold:
            neighbors[doc_id][other_id] = similarity
    for doc_id in sets:
        visited, frontier = {doc_id}, {doc_id}
        while (
            frontier := {other_id for node in frontier for other_id in neighbors[node]}
            - visited
        ):
            visited |= frontier
        yield doc_id, min(visited), len(neighbors[doc_id]), max(
            neighbors[doc_id].values(), default=None
        )
