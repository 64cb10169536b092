"""Main text of web pages by a style tree of each site.

The pages of one host are merged into a tree of style paths (element names with their classes).
A branch is important when its texts differ from page to page and unimportant when they recur:
the entropy of each text over the pages, relative to that of a text on every page.  Branches
of low importance are menus, notices and other furniture of the site and are removed from each
page, as are elements that never hold article text.  A site of few pages says little by itself, so
its importances are drawn towards those of the same style path on all sites.  Copies of a page,
which may have other headings, count once, as they would make its text look like furniture.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.html_blocks import HEADINGS, blocks_of
from tablewise.session import broadcast_if_small, cut_lineage

# Importance on all sites counts as much as so many pages of the site itself.
SHARED_PAGES = 2
LEAST_IMPORTANCE = 0.4
# Elements that hold the text of an article; recurring ones, such as subheadings, belong to it.
TEXT = HEADINGS | frozenset("p ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tr td th".split())


def host_of(url: str) -> Column:
    """Host of a URL column in lower case; empty for null."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def body_of(blocks: list[tuple[str, int, str]]) -> int:
    """A number for the text of a page without headings, of its article where one is marked."""
    marked = any(article for _, article, _ in blocks)
    body = [text for path, article, text in blocks
            if (article or not marked) and path.rpartition("/")[2].split(".")[0] not in HEADINGS]
    digest = blake2b("\n".join(body or [text for _, _, text in blocks]).encode("utf-8", "replace"), digest_size=8)
    return int.from_bytes(digest.digest(), "big", signed=True)


def style_tree(pages: DataFrame, url: str, html: str) -> DataFrame:
    """``host``, ``path``, ``n_pages`` and ``importance`` of every branch of every site."""

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"], strict=True):
                seen, blocks = set(), blocks_of(page or "")
                body = body_of(blocks)
                for path, _, text in blocks:
                    content = zlib.crc32(text.encode("utf-8", "replace")) << 24 | len(text) % 2**24
                    if (path, content) not in seen:
                        rows.append((host, path, content, body, int(path not in seen)))
                        seen |= {path, (path, content)}
            yield pd.DataFrame(rows, columns=["host", "path", "content", "body", "first"])

    found = (pages.select(host_of(url).alias("host"), F.col(html).alias("html"))
             .mapInPandas(texts, "host string, path string, content long, body long, first long")
             .groupBy("host", "path", "content", "body").agg(F.max("first").alias("first")))
    by_text = found.groupBy("host", "path", "content").agg(F.count("*").alias("n"), F.sum("first").alias("first"))
    leaves = by_text.groupBy("host", "path").agg(F.sum("n").alias("texts"), F.sum("first").alias("n_pages"),
                                                 F.sum(F.col("n") * F.log("n")).alias("entropy"))
    # A branch has the texts of all paths below it.
    names = F.split("path", "/")
    branches = leaves.withColumn("path", F.explode(F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(names), F.lit(2))), lambda i: F.array_join(F.slice(names, 1, i), "/"))))
    own = cut_lineage(branches.groupBy("host", "path").agg(F.max("n_pages").alias("n_pages"), F.sum("texts").alias("texts"),
                                                 F.sum("entropy").alias("entropy"))
            .select("host", "path", "n_pages",
                    F.when(F.col("n_pages") > 1, 1 - F.col("entropy") / F.col("texts") / F.log("n_pages"))
                    .otherwise(1.0).alias("importance")))
    shared = (own.where("n_pages > 1").groupBy("path")
              .agg(F.count("*").alias("_sites"), (F.sum(F.col("importance") * F.col("n_pages")) / F.sum("n_pages")).alias("_shared"))
              .where("_sites > 1").drop("_sites"))
    drawn = (F.col("importance") * F.col("n_pages") + F.col("_shared") * SHARED_PAGES) / (F.col("n_pages") + SHARED_PAGES)
    return (own.join(broadcast_if_small(shared), "path", "left")
            .select("host", "path", "n_pages",
                    F.when(F.col("n_pages") > 1, F.coalesce(drawn, "importance")).otherwise(1.0).alias("importance")))


def covers(branch: str, path: str, article: int) -> bool:
    """Whether a branch holds a block and can be removed from its article.

    Within an article (see ``blocks_of``) only boxes can, not its text elements or what is around it.
    """
    if path != branch and not path.startswith(branch + "/"):
        return False
    return not article or len(branch) > article and branch.rpartition("/")[2].split(".")[0] not in TEXT


def article(page: str, furniture: set[str]) -> str:
    """Text of a page without the branches in ``furniture``.

    Where the page marks an article, only that counts.  If nothing would be left, the site
    repeats its articles and they are kept.
    """
    found = blocks_of(page)
    if any(main for _, main, _ in found):
        found = [block for block in found if block[1]]
    kept = [text for path, main, text in found if not any(covers(f, path, main) for f in furniture)]
    return " ".join(kept or [text for _, _, text in found])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Adds ``text`` and ``n_chars`` to every page.

    Null and empty pages have empty text; pages without a URL form one site.  Repeated rows are
    pages of their own.  Columns of these names are replaced; all others stay.
    """
    furniture = cut_lineage(style_tree(pages, url, html)
                            .where(f"importance < {LEAST_IMPORTANCE}")
                            .groupBy(F.col("host").alias("_host")).agg(F.sort_array(F.collect_set("path")).alias("_furniture")))

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for found, paths in batches:
            yield pd.Series([article(page or "", set(() if own is None else own))
                             for page, own in zip(found, paths, strict=True)], dtype=object)

    return (pages.join(broadcast_if_small(furniture), host_of(url) == F.col("_host"), "left")
            .withColumn("text", text_of(F.col(html), F.col("_furniture")))
            .withColumn("n_chars", F.length("text").cast("long")).drop("_host", "_furniture"))
