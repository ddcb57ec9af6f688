"""Extract the main text of each web page using a per-host consensus on the article's DOM path.

The first pass scores every page's containers. Each page votes for its top-scoring path and keeps
that text as a candidate. Spark counts the votes by host and normalised path to find each page's
consensus path. If it differs from the candidate's path, the page is re-extracted at the consensus
path, which recovers short articles that are outscored by a long comment thread. Voting shuffles
no text or markup, and only pages with an overridden path are parsed twice.
"""

from collections import Counter, defaultdict
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)

from flatledger.llm.html_blocks import CONTAINER_TAGS, Element, ParsedPage
from flatledger.llm.tasks import map_slices, stored, text_or_empty
from flatledger.operators.joins import join_lookup
from flatledger.operators.sparse_joins import join_sparse
from flatledger.sources.workspace import measured

HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
)
# Fraction of a container's weight passed to its parent, so a wrapper must add text to outscore it.
SCORE_PROPAGATION_FACTOR = 0.85
TAG_BONUS = {"article": 3.0, "main": 1.5}
NAME_BONUS = 1.15
HEADLINE_BONUS = 1.5
MIN_VOTES = 2

ARTICLE_SCHEMA = "page_id long, url string, text string, path string"
CANDIDATE_SCHEMA = (
    f"{ARTICLE_SCHEMA}, page long, host string, path_key long, path_keys array<long>"
)


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_chars`` and source ``path``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, blocks are trimmed and joined, and whitespace is
    collapsed. ``paths`` is the output of ``find_consensus_paths``, computed from ``pages`` by
    default. Each page uses the highest-support path of its host that it contains, falling back
    to its own top-scoring path if it contains none or has no host.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty HTML
    yields empty text, and other columns are ignored. Pages are never partitioned by host.
    """
    keyed_pages = _with_page_key(pages)
    candidates = stored(_extract_candidates(keyed_pages))
    overrides = measured(
        _find_path_overrides(
            candidates, _select_majority_paths(candidates) if paths is None else paths
        )
    )
    columns = ["page_id", "url", "text", "path"]
    articles = candidates.select(*columns)
    if overrides.count:
        unchanged = join_sparse(candidates, overrides, "page", "left_anti").select(
            *columns
        )
        overridden = join_sparse(
            keyed_pages, overrides, "page", "inner", keys_from=candidates
        )
        corrected = map_slices(
            overridden.select("page_id", "url", "html", "path"),
            _extract_at_paths,
            ARTICLE_SCHEMA,
        )
        articles = unchanged.union(corrected)
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "path")


def find_consensus_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return one row per ``host`` and consensus ``path``, with its ``path_key`` and ``support``.

    A path qualifies if it scores highest on a majority of the pages that contain it, and on at
    least ``min_votes`` pages, so each of a host's layouts gets its own path. ``support`` is the
    share of those pages that voted for it, smoothed downwards for small samples.
    """
    return _select_majority_paths(
        stored(_extract_candidates(_with_page_key(pages)).drop("text")), min_votes
    )


def _with_page_key(pages: DataFrame) -> DataFrame:
    """Add a ``page`` key hashed from the extraction inputs, so ids may be null or duplicated."""
    host = regexp_extract(lower(text_or_empty("url")), HOST_PATTERN, 1)
    html = text_or_empty("html")
    return pages.select(
        col("page_id").cast("long"),
        "url",
        xxhash64(host, html).alias("page"),
        host.alias("host"),
        html.alias("html"),
    )


def _extract_candidates(keyed_pages: DataFrame) -> DataFrame:
    return map_slices(keyed_pages, _extract_candidate_batch, CANDIDATE_SCHEMA)


def _select_majority_paths(
    candidates: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    votes = (
        candidates.filter("path_key IS NOT NULL")
        .groupBy("host", "path", "path_key")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= min_votes)
    )
    page_counts = (
        candidates.select(explode("path_keys").alias("path_key"))
        .groupBy("path_key")
        .count()
    )
    return (
        votes.join(page_counts.hint("merge"), "path_key")
        .filter("2 * votes > count")
        .selectExpr("host", "path", "path_key", "votes / (count + 1) AS support")
    )


def _find_path_overrides(
    candidates: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Return each ``page`` whose consensus ``path`` differs from its candidate's path."""
    page_paths = candidates.selectExpr(
        "page", "path_key AS own_key", "explode(path_keys) AS path_key"
    )
    return (
        join_lookup(
            page_paths,
            consensus_paths.select("path_key", "path", "support"),
            ["path_key"],
            "inner",
        )
        .groupBy("page", "own_key")
        .agg(F.max(struct("support", "path", "path_key")).alias("winner"))
        .filter("winner.path_key IS DISTINCT FROM own_key")
        .select("page", "winner.path")
    )


class _ScoredPage:
    """A page's non-empty containers indexed by path, with the top-scoring path in ``best``."""

    def __init__(self, html: str) -> None:
        page = ParsedPage(html)
        self._runs = page.runs
        self._furniture, headline_ancestors = _furniture(page.elements)

        weights, elements_with_text = Counter(), set()
        for run in page.runs:
            if run.element not in self._furniture and (
                text_length := len(run.text.strip())
            ):
                weights[run.element] += 0 if run.is_link else text_length
                elements_with_text.add(run.element)

        scores = Counter()
        self.containers: dict[str, list[Element]] = defaultdict(list)
        for element in reversed(page.elements):
            if element not in elements_with_text:
                continue
            elements_with_text.add(element.parent)
            is_container = element.tag in CONTAINER_TAGS or element.parent is None
            weights[element.parent] += weights[element] * (
                SCORE_PROPAGATION_FACTOR if is_container else 1
            )
            if is_container:
                path = ">".join(element.path)
                self.containers[path].append(element)
                # <article> and <main> elements are candidates even if they contain only links.
                weight = max(weights[element], element.tag in TAG_BONUS)
                scores[path] += weight * _score_multiplier(
                    element, element in headline_ancestors
                )
        self.best = max(+scores, key=scores.get, default=None)

    def text(self, path: str | None) -> str:
        runs, end = [], 0
        for container in reversed(self.containers.get(path, [])):
            runs += self._runs[max(container.first_run, end) : container.end_run]
            end = max(end, container.end_run)
        content_runs = (run for run in runs if run.element not in self._furniture)
        blocks = groupby(content_runs, attrgetter("block"))
        return " ".join(
            " ".join("".join(run.text for run in block) for _, block in blocks).split()
        )


def _furniture(elements: list[Element]) -> tuple[set[Element], set[Element]]:
    """Return the boilerplate elements and the ancestors of non-boilerplate headlines.

    Some sites wrap the whole page in a form, or in a container named after its sidebar. Boilerplate
    names are therefore ignored on elements that contain ``main``, or a headline and paragraphs.
    """
    subtree_tags = defaultdict(set)
    for element in reversed(elements):
        if element.may_be_wrapper or not element.is_furniture:
            subtree_tags[element] |= {element.tag} & {"main", "h1", "p"}
            subtree_tags[element.parent] |= subtree_tags[element]
    boilerplate = set()
    for element in elements:
        contains_article = "main" in subtree_tags[element] or subtree_tags[element] >= {
            "h1",
            "p",
        }
        is_wrapper = element.may_be_wrapper and contains_article
        if element.parent in boilerplate or (element.is_furniture and not is_wrapper):
            boilerplate.add(element)
    headline_ancestors = set()
    for element in reversed(elements):
        if element in headline_ancestors or (
            element.tag == "h1" and element not in boilerplate
        ):
            headline_ancestors.add(element.parent)
    return boilerplate, headline_ancestors


def _score_multiplier(element: Element, has_headline: bool) -> float:
    bonus = TAG_BONUS.get(element.tag, NAME_BONUS if element.is_named_article else 1)
    return bonus * (HEADLINE_BONUS if has_headline and element.parent else 1)


def _extract_candidate_batch(
    page_ids: pa.Array,
    urls: pa.Array,
    pages: pa.Array,
    hosts: pa.Array,
    htmls: pa.Array,
) -> list:
    texts = []
    paths = []
    best_path_keys = []
    all_path_keys = []
    for host, html in zip(hosts.to_pylist(), htmls.to_pylist(), strict=True):
        page = _ScoredPage(html)
        keys_by_path = (
            {path: _path_key(host, path) for path in page.containers} if host else {}
        )
        texts.append(page.text(page.best))
        paths.append(page.best)
        best_path_keys.append(keys_by_path.get(page.best))
        all_path_keys.append(list(keys_by_path.values()))
    return [page_ids, urls, texts, paths, pages, hosts, best_path_keys, all_path_keys]


def _path_key(host: str, path: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(f"{host} {path}".encode()), signed=True)


def _extract_at_paths(
    page_ids: pa.Array, urls: pa.Array, htmls: pa.Array, paths: pa.Array
) -> list:
    html_path_pairs = zip(htmls.to_pylist(), paths.to_pylist(), strict=True)
    return [
        page_ids,
        urls,
        [_ScoredPage(html).text(path) for html, path in html_path_pairs],
        paths,
    ]
