"""Per-host majority voting on which container paths hold the article.

Scoring a page in isolation is error-prone, for example when its comments are longer than its article. Each page
therefore votes for the path of its top-scoring container, and a second pass extracts text using the winning paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.columns import Fields, TextFunction, unique_column_name
from linewise.llm.extraction.containers import BODY_PATH_ID, Outline, element_path
from linewise.llm.joins import with_lookup
from linewise.runtime.limits import Limit
from linewise.runtime.scratch import materialize, materialize_measured

# Maximum winning paths joined to all of a host's pages as one list. Above this, each page looks up only its own paths.
MAX_LISTED_PATHS = Limit("spark.linewise.maxListedPaths", 8)

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(?i:www\.)?(\[[^\]/]*\]|[^/?#:\s]*)"
_OUTPUT_TYPES = {"text": "string", "content_path": "string", "by_consensus": "boolean"}


def with_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Extract the article from each page's ``html`` into ``text``, as whitespace-normalized blocks joined by newlines.

    A path wins on a host if it gets at least ``min_votes`` votes and a majority among the pages where it
    contains prose. Any number of paths may win. Each page uses the first applicable winner, ordered by votes
    and then by id, and falls back to its own top-scoring container; ``content_path`` and ``by_consensus``
    record the choice. A page whose ``url`` is null or has no host is scored in isolation. Null or empty HTML
    and boilerplate-only pages produce empty text. Duplicate rows are all returned, and each one votes. HTML is
    shuffled only if the winner lists are too large to broadcast, and even then large hosts do not cause skew.
    """
    vote_counts = materialize(_count_path_votes(pages, min_votes))
    limit = MAX_LISTED_PATHS.of(pages.sparkSession)
    hosts = vote_counts.groupBy("host_id").agg(
        F.max("pages").alias("rows"), F.count_if("wins").alias("winners")
    )
    hosts, max_winners = materialize_measured(
        hosts.filter(F.col("winners") > 0), F.max("winners")
    )
    winners = vote_counts.filter("wins")
    within_limit = F.col("winners") <= limit

    lookups = {
        unique_column_name(pages, "host_winners"): (
            _host_id(),
            _winners_by_host(hosts.filter(within_limit), winners),
        )
    }
    if (max_winners or 0) > limit:
        page_winners = _winners_by_page(pages, hosts.filter(~within_limit), winners)
        lookups[unique_column_name(pages, "page_winners")] = (_page_key(), page_winners)
    for name, (join_key, lookup) in lookups.items():
        pages = with_lookup(
            pages, name, join_key, lookup, scatter=F.struct("url", "html")
        )
    path_ids = F.coalesce(*[F.col(name)["path_ids"] for name in lookups])
    return (
        TextFunction(_extract, _OUTPUT_TYPES)
        .add_to(pages, "html", path_ids)
        .drop(*lookups)
    )


def _count_path_votes(pages: DataFrame, min_votes: int) -> DataFrame:
    """Count ``pages`` and ``votes`` per ``host_id`` and ``path_id``, keeping winners (``wins``) and body paths."""
    vote_fn = TextFunction(
        _compute_votes, {"vote": "long", "contenders": "array<long>"}
    )
    pages_with_host = pages.select(_host_id().alias("host_id"), "html").filter(
        F.isnotnull("host_id")
    )
    vote_counts = (
        vote_fn.add_to(pages_with_host, "html")
        .select("host_id", "vote", F.explode_outer("contenders").alias("path_id"))
        .groupBy("host_id", "path_id")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("vote") == F.col("path_id")).alias("votes"),
        )
    )
    # Every page has a body, so keep that row to get the host's page count.
    is_body = F.col("path_id") == BODY_PATH_ID
    votes = F.col("votes")
    is_winner = (votes >= min_votes) & (2 * votes > F.col("pages"))
    return vote_counts.filter(is_winner | is_body).withColumn("wins", is_winner)


def _winners_by_host(hosts: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the ranked winning paths for each host in ``hosts``."""
    return (
        winners.join(hosts, "host_id")
        .groupBy(F.col("host_id").alias("key"), "rows")
        .agg(_ranked_paths())
    )


def _winners_by_page(
    pages: DataFrame, hosts: DataFrame, winners: DataFrame
) -> DataFrame:
    """Return the winning paths for each page of ``hosts``, limited to the page's candidates to bound the list size."""
    hosts = hosts.select(F.col("host_id").alias("key"), "rows")
    pages_with_host = with_lookup(
        pages.select("url", "html"),
        "host",
        _host_id(),
        hosts,
        scatter=F.struct("url", "html"),
    )
    candidates = (
        TextFunction(_list_candidates, {"candidates": "array<long>"})
        .add_to(
            pages_with_host.filter(F.isnotnull("host")).select(
                _page_key().alias("page"), "html"
            ),
            "html",
        )
        .select("page", "page.host_id", F.explode_outer("candidates").alias("path_id"))
    )
    path_key = F.struct("host_id", "path_id")
    path_lookup = winners.select(
        path_key.alias("key"), F.col("pages").alias("rows"), "votes"
    )
    return (
        with_lookup(candidates, "winner", path_key, path_lookup, scatter=F.col("page"))
        .filter(F.isnotnull("winner"))
        .select(F.col("page").alias("key"), "path_id", "winner.votes")
        .groupBy("key")
        .agg(F.count("*").alias("rows"), _ranked_paths())
        .withColumn("rows", F.col("rows") / F.size("path_ids"))
    )


def _ranked_paths() -> Column:
    return F.sort_array(F.collect_set(F.struct(-F.col("votes"), "path_id")))[
        "path_id"
    ].alias("path_ids")


def _page_key() -> Column:
    """Return a page's join key. A hash collision merges winner lists but does not change either page's text."""
    return F.struct(
        _host_id().alias("host_id"), F.xxhash64("url", "html").alias("digest")
    )


def _host_id() -> Column:
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1))
    return F.when(host != "", F.xxhash64(host))


def _compute_votes(markup: pa.Array) -> Fields:
    votes, eligible_paths = zip(
        *[Outline(page).ballot() for page in markup.to_pylist()]
    )
    return {"vote": pa.array(votes, pa.int64()), "contenders": pa.array(eligible_paths)}


def _list_candidates(markup: pa.Array) -> Fields:
    return {
        "candidates": pa.array(
            [Outline(page).candidates() for page in markup.to_pylist()],
            pa.list_(pa.int64()),
        )
    }


def _extract(markup: pa.Array, winners: pa.Array) -> Fields:
    columns = zip(*map(_extract_page, markup.to_pylist(), winners.to_pylist()))
    return {name: pa.array(values) for name, values in zip(_OUTPUT_TYPES, columns)}


def _extract_page(
    markup: str | None, winners: list[int] | None
) -> tuple[str, str, bool]:
    outline = Outline(markup)
    consensus = outline.along(winners or ())
    containers = consensus or outline.own_choice()
    return (
        outline.text_of(containers),
        element_path(containers[0] if containers else None),
        bool(consensus),
    )
