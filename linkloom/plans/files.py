"""The text-file jobs, run on warehouse tables that are first exported in the jobs' input format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from linkloom import scratch
from linkloom.jobs import graphs, scoring, top_lists
from linkloom.jobs.intake import validate_lines, quarantine
from linkloom.operators.graph import Graph
from linkloom.operators.lines import LineLayout, parse_lines
from linkloom.plans.common import DEFAULT_SITE, resolve_output_dir
from linkloom.settings import TOP_PAGES
from linkloom.sources import text
from linkloom.sources.snapshots import write_table
from linkloom.sources.tables import Tables


def _export_crawl(source: Tables) -> tuple[str, str]:
    crawl_path, urls_path = (
        scratch.new_scratch_path(source.spark, name) for name in ("crawl", "urls")
    )
    text.write_crawl(source["crawl_records"], crawl_path)
    text.write_url_table(source["doc_urls"], urls_path)
    return crawl_path, urls_path


def _export_lines(lines: DataFrame) -> str:
    path = scratch.new_scratch_path(lines.sparkSession, "lines")
    text.write_fields(lines, path, "line_text")
    return path


def build_url_index(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Assign a vertex id to every crawled or linked URL."""
    crawl_path, urls_path = _export_crawl(Tables(spark, tables))
    return graphs.build_url_index(
        spark, crawl_path, urls_path, resolve_output_dir(spark, output)
    )


def build_link_graph(
    spark: SparkSession,
    tables: str,
    *,
    site: str = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Build the site's adjacency lists from the crawl, using the ids in the stored URL index."""
    source = Tables(spark, tables)
    index_path = scratch.new_scratch_path(spark, "index")
    crawl_path, urls_path = _export_crawl(source)
    text.write_url_index(source["url_index"], index_path)
    adjacency = graphs.build_link_graph(
        spark,
        crawl_path,
        urls_path,
        index_path,
        site,
        resolve_output_dir(spark, output),
    )
    return adjacency.withColumnRenamed("degree", "out_degree")


def build_reverse_graph(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Invert the adjacency lines into backlink lists."""
    adjacency_path = _export_lines(Tables(spark, tables)["adjacency_lines"])
    backlinks = graphs.build_reverse_graph(
        spark, adjacency_path, resolve_output_dir(spark, output)
    )
    return backlinks.withColumnRenamed("degree", "in_degree")


def build_adjacency(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write the logged edges to <output>/adjacency as input for the scoring jobs."""
    path = f"{resolve_output_dir(spark, output)}/adjacency"
    return graphs.export_adjacency(Tables(spark, tables).graph(), path).drop("degree")


def adjacency_to_edges(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Load the valid adjacency lines into <output>/edges and <output>/vertices."""
    output = resolve_output_dir(spark, output)
    parsed = parse_lines(Tables(spark, tables)["adjacency_lines"], LineLayout.ADJACENCY)
    valid_lines = validate_lines(parsed, output)
    write_table(Graph.from_lists(valid_lines).vertices(), f"{output}/vertices")
    edges = valid_lines.selectExpr(
        "line_no", "vertex_id AS src", "explode(neighbors) AS dst"
    )
    return write_table(edges, f"{output}/edges")


def load_state_files(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Validate all saved rank, hub and authority lines, and quarantine the invalid ones."""
    source = Tables(spark, tables)
    rank_state = source["rank_state_lines"].withColumn("kind", lit("rank"))
    hits_state = source["hub_authority_lines"].withColumnRenamed("side", "kind")
    rank_state = parse_lines(rank_state, LineLayout.RANK_STATE)
    hits_state = parse_lines(hits_state, LineLayout.HITS_STATE)
    parsed = rank_state.unionByName(hits_state)
    invalid_lines = parsed.filter(~col("is_valid")).select(
        "kind", "line_no", "line_text"
    )
    quarantine(invalid_lines, resolve_output_dir(spark, output), "lines")
    neighbor_count = array_size("neighbors").cast("bigint").alias("neighbor_count")
    return parsed.select(
        "kind", "line_no", "is_valid", "vertex_id", "score", neighbor_count
    )


def rank_pages(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Run PageRank on the adjacency lines, writing state files for each iteration."""
    adjacency_path = _export_lines(Tables(spark, tables)["adjacency_lines"])
    return scoring.rank_pages(
        spark, adjacency_path, resolve_output_dir(spark, output)
    ).drop("start_score")


def score_hubs_authorities(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Run HITS on the adjacency lines, writing state files for each iteration."""
    adjacency_path = _export_lines(Tables(spark, tables)["adjacency_lines"])
    return scoring.score_hubs_authorities(
        spark, adjacency_path, resolve_output_dir(spark, output)
    )


def resume_rank_from_state(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Resume PageRank from the saved rank state lines."""
    state_path = _export_lines(Tables(spark, tables)["rank_state_lines"])
    return scoring.resume_rank(
        spark, state_path, resolve_output_dir(spark, output)
    ).drop("out_degree")


def resume_hubs_authorities_from_state(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Resume HITS from the saved hub and authority state lines."""
    lines = Tables(spark, tables)["hub_authority_lines"]
    state_paths = [
        _export_lines(lines.filter(col("side") == side))
        for side in ("hub", "authority")
    ]
    return scoring.resume_hubs_authorities(
        spark, *state_paths, resolve_output_dir(spark, output)
    )


def rank_site(
    spark: SparkSession,
    tables: str,
    *,
    site: str = DEFAULT_SITE,
    length: int = TOP_PAGES,
    output: str | None = None,
) -> DataFrame:
    """Compute the site's top pages by PageRank, authority and hub score from the raw crawl."""
    crawl_path, urls_path = _export_crawl(Tables(spark, tables))
    output = resolve_output_dir(spark, output)
    return top_lists.rank_site(
        spark, crawl_path, urls_path, site, output, length=length
    ).drop("vertex_id")
