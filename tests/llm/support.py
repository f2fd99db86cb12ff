"""Small corpora for the operator tests. All text is synthetic, generated from random syllables."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    a b cuts component_id copies count end fingerprint found group ids item_id key label leads leaky_id length node
    offset owner position row rows score seed share source_id start target trained turns vector votes weight
""".split()


class TextGenerator(Random):
    """Generates random words whose frequencies follow Zipf's law."""

    def words(self, num_words: int) -> list[str]:
        return self.choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=num_words)

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, words: list[str], num_edits: int) -> list[str]:
        """Return a copy of ``words`` with ``num_edits`` substitutions, insertions and deletions, none at either end."""
        words = list(words)
        for i in range(num_edits):
            position = self.randrange(4, len(words) - 4)
            words[position : position + (i % 3 != 1)] = [f"new{i}"] * (i % 3 != 2)
        return words


LONG_TEXT = TextGenerator(0).text(60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "x" * 50_000),
    (6, "Ёж été 東京 🙂 \0"),
    (7, "tied text"),
    (8, "tied text"),
    (9, "a repeated row"),
    (9, "a repeated row"),
    (None, "a row without any id"),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
