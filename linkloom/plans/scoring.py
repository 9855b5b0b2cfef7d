"""Queries that compute PageRank and HITS scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.functions.columns import round_significant
from linkloom.jobs import restartable
from linkloom.operators import hits, rank_variants, ranking, urls
from linkloom.operators.ordering import top_rows_per_group
from linkloom.operators.spam import majority_vote_labels
from linkloom.plans.common import resolve_output_dir
from linkloom.settings import HISTORIC_VERTEX_COUNT, ITERATIONS, TOP_PAGES
from linkloom.sources.tables import Tables


def rank_with_snapshots(
    spark: SparkSession,
    tables: str,
    *,
    iterations: int = ITERATIONS,
    output: str | None = None,
) -> DataFrame:
    """Snapshot each PageRank iteration to <output>/ranks; rerun to resume an interrupted job."""
    snapshot_dir = f"{resolve_output_dir(spark, output)}/ranks"
    snapshots = restartable.rank_with_snapshots(
        Tables(spark, tables).graph(), snapshot_dir, iterations
    )
    return snapshots.read_many(range(iterations)).select(
        "iteration", "vertex_id", "rank_score"
    )


def hubs_authorities_with_snapshots(
    spark: SparkSession,
    tables: str,
    *,
    iterations: int = ITERATIONS,
    output: str | None = None,
) -> DataFrame:
    """Snapshot both HITS scores to <output> each iteration; rerun to resume an interrupted job."""
    graph = Tables(spark, tables).graph()
    return restartable.hits_with_snapshots(
        graph, resolve_output_dir(spark, output), iterations
    )


def dangling_mass(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the saved PageRank of dangling pages (those without out-links)."""
    source = Tables(spark, tables)
    return ranking.dangling_mass(source.graph(), source["saved_scores"])


def rank_step(spark: SparkSession, tables: str) -> DataFrame:
    """Apply one PageRank iteration to the saved ranks and report each page's incoming rank."""
    source = Tables(spark, tables)
    return ranking.rank_step(source.graph(), source["saved_scores"])


def hub_authority_step(spark: SparkSession, tables: str) -> DataFrame:
    """Apply one HITS iteration to the saved hub and authority scores."""
    source = Tables(spark, tables)
    return hits.hits_step(source.graph(), source["saved_scores"])


def rank_fixed_vertex_count(
    spark: SparkSession, tables: str, *, vertex_count: int = HISTORIC_VERTEX_COUNT
) -> DataFrame:
    """Run PageRank on the scale of earlier runs: a fixed vertex count and no isolated vertices."""
    options = ranking.RankOptions(vertex_count=vertex_count, keep_isolated=False)
    return ranking.surfer_ranks(Tables(spark, tables).graph(), options=options)


def rank_until_converged(
    spark: SparkSession, tables: str, *, tolerance: float = 1e-6
) -> DataFrame:
    """Run PageRank until it converges within ``tolerance``."""
    ranks = ranking.ranks_until_stable(Tables(spark, tables).graph(), tolerance)
    return ranks.withColumnRenamed("iterations", "rounds")


def rank_round_report(
    spark: SparkSession, tables: str, *, iterations: int = ITERATIONS
) -> DataFrame:
    """Report convergence metrics for each PageRank iteration."""
    return ranking.convergence_report(Tables(spark, tables).graph(), iterations)


def rank_each_site(
    spark: SparkSession, tables: str, *, length: int = TOP_PAGES
) -> DataFrame:
    """Return each host's top pages by PageRank, using only intra-host links."""
    links = urls.resolve_anchors(Tables(spark, tables)["raw_anchors"])
    order_by = [round_significant(col("rank_score")).desc(), "url"]
    top_pages = top_rows_per_group(
        rank_variants.rank_within_hosts(links), ["host"], order_by, length
    )
    return top_pages.select("host", "position", "url", "rank_score")


def rank_without_navigation(
    spark: SparkSession, tables: str, *, share: float = 0.05
) -> DataFrame:
    """Run PageRank with site-wide navigation links excluded."""
    return rank_variants.rank_without_navigation(Tables(spark, tables).graph(), share)


def rank_merged_url_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Run PageRank after merging URL variants that normalize to the same page."""
    source = Tables(spark, tables)
    return rank_variants.rank_merged_variants(source.graph(), source["url_index"])


def host_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Run PageRank on the host graph, weighted by the number of page links between hosts."""
    return rank_variants.host_rank(
        urls.filter_valid_anchors(Tables(spark, tables)["raw_anchors"])
    )


def topic_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Run personalized PageRank from each topic's seed pages."""
    source = Tables(spark, tables)
    return rank_variants.topic_rank(source.graph(), source["topic_pages"])


def trust_and_distrust(
    spark: SparkSession, tables: str, *, topic: str = "trusted"
) -> DataFrame:
    """Propagate trust forward from trusted seeds (TrustRank) and distrust backward from spam."""
    source = Tables(spark, tables)
    trusted_seeds = source["topic_pages"].filter(col("topic") == topic)
    spam_seeds = majority_vote_labels(source["spam_reviews"]).filter("is_spam")
    return rank_variants.trust_and_distrust(source.graph(), trusted_seeds, spam_seeds)


def normalized_hubs_authorities(spark: SparkSession, tables: str) -> DataFrame:
    """Compute L2-normalized HITS scores, so that different crawls can be compared."""
    return hits.normalized_hits(Tables(spark, tables).graph())


def topic_hubs_authorities(spark: SparkSession, tables: str) -> DataFrame:
    """Run HITS on the subgraph of each topic's seed pages and their neighbors."""
    source = Tables(spark, tables)
    return hits.topic_hits(source.graph(), source["topic_pages"])
