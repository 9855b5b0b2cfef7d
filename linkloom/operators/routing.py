"""Message passing along edges, the step shared by all iterative graph algorithms."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linkloom import settings
from linkloom.loops import fixed_partitions
from linkloom.operators.skew import KeyProfile, profile_keys
from linkloom.session import bind_to_effective_session, bind_to_session


@contextmanager
def pinned(frame: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache ``frame`` partitioned and sorted by ``keys``, so joins on them never reshuffle it.

    If an executor is lost, only its cached partitions are recomputed from the input.
    """
    num_partitions = settings.get_shuffle_partitions(frame.sparkSession)
    cached = (
        bind_to_effective_session(frame)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        yield bind_to_session(cached, frame.sparkSession)
    finally:
        cached.unpersist()


@dataclass(frozen=True)
class EdgeRouter:
    """Edges partitioned and cached for repeated joins on the source vertex."""

    edges: DataFrame
    sources: KeyProfile
    keys: list[str]

    def send(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to the outgoing edges of its ``vertex_id``."""
        src_state = self.sources.replicate(state.withColumnRenamed("vertex_id", "src"))
        return self.edges.join(src_state, self.keys)


@contextmanager
def routed(
    edges: DataFrame,
    *,
    within: Sequence[str] = (),
    keys_from: DataFrame | None = None,
    messages: int = 1,
) -> Iterator[EdgeRouter]:
    """Partition and cache distinct ``src, dst`` edges for iteration, under ``fixed_partitions``.

    The edges are shuffled once. Each iteration shuffles only its messages, and messages to a hot
    target are pre-aggregated. The edges of a hot source are salted across many tasks.

    Args:
        within: columns that split the edges into separate graphs; the state must include them.
        keys_from: a table with the same source keys that is cheaper to scan than ``edges``.
        messages: approximate messages per edge per iteration, used to size the partitions.
    """
    src_profile = profile_keys(edges if keys_from is None else keys_from, "src")
    keys = [*src_profile.join_columns, *within]
    with (
        fixed_partitions(edges.sparkSession, src_profile.rows * messages),
        pinned(src_profile.salt(edges, "dst"), keys) as cached_edges,
    ):
        yield EdgeRouter(cached_edges, src_profile, keys)


def with_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop for each vertex, with nulls in the other edge columns.

    Self-loops carry a vertex's own state into the next iteration, which avoids a second join.
    """
    self_loops = vertices.selectExpr("vertex_id AS src", "vertex_id AS dst")
    return edges.unionByName(self_loops, allowMissingColumns=True)
