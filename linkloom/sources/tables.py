"""The Parquet tables of a crawl warehouse, each stored as ``<folder>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.graph import Graph

SCHEMAS = {
    "crawl_records": "doc_id bigint, payload string, fetched_at timestamp, batch_no int",
    "doc_urls": "line_no bigint, doc_id bigint, url string",
    "pages": "page_id bigint, url string, html string",
    "raw_anchors": (
        "fetch_id bigint, page_url string, anchor string, href string, link_text string, "
        "found_at timestamp, batch_no int"
    ),
    "url_index": "vertex_id bigint, url string",
    "link_edges": "src bigint, dst bigint, seen_at timestamp, batch_no int",
    "adjacency_lines": "line_no bigint, line_text string",
    "rank_state_lines": "line_no bigint, line_text string",
    "hub_authority_lines": "line_no bigint, side string, line_text string",
    "saved_scores": "vertex_id bigint, rank_score double, authority_score double, hub_score double",
    "spam_reviews": "vertex_id bigint, is_spam boolean, reviewed_at timestamp",
    "topic_pages": "topic string, vertex_id bigint",
}


@dataclass(frozen=True)
class Tables:
    """Reads tables from a directory with their declared schemas, e.g. ``tables["url_index"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def graph(self) -> Graph:
        """Build the link graph from the ``link_edges`` table."""
        return Graph.from_links(self["link_edges"])
