"""Extract the main text of web pages with one inferred wrapper per host."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gavel.llm.columns import free_names
from gavel.llm.wrappers import Part, align, main_region, page_wrapper, text_in, to_rows


def infer_wrappers(pages: DataFrame, groups: int = 64) -> DataFrame:
    """(host, wrapper, region) from all pages (host, html), the wrapper as JSON.

    Each task aligns the pages it reads; the partial wrappers of a host are aligned
    in ``groups`` groups and then with each other, so no host's pages meet in one task.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[Part]] = {}
        for b in batches:
            for host, html in zip(b["host"], b["html"]):
                new = page_wrapper(html)
                known[host] = align(known[host], new) if host in known else new
        rows = [(host, json.dumps(to_rows(wrapper))) for host, wrapper in known.items()]
        yield pd.DataFrame(rows, columns=["host", "wrapper"], dtype=object)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[Part] = []
        for n, text in enumerate(sorted(rows["wrapper"])):
            new = [Part(**p) for p in json.loads(text)]
            wrapper = align(wrapper, new) if n else new
        row = (str(rows["host"].iloc[0]), json.dumps(to_rows(wrapper)), main_region(wrapper))
        return pd.DataFrame([row], columns=["host", "wrapper", "region"], dtype=object)

    schema = "host string, wrapper string"
    some = pages.mapInPandas(partial, schema).withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(groups)))
    fewer = some.groupBy("host", "part").applyInPandas(merged, f"{schema}, region string")
    return fewer.groupBy("host").applyInPandas(merged, f"{schema}, region string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text``: the article of each page as one line of text.

    ``pages`` needs url and html; all columns stay, an existing ``main_text`` is
    replaced. Null or empty pages, and pages with nothing but surroundings, give
    empty text. A page without its host's usual region is judged by its own
    wrapper. Pages with a null or odd url form one host.
    """
    kept = [c for c in pages.columns if c.lower() != "main_text"]
    host, own_host, region = free_names(kept, "host_", "own_host_", "region_")
    site = F.coalesce(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1), F.lit(""))
    html = F.coalesce(F.col("html"), F.lit(""))
    regions = infer_wrappers(pages.select(site.alias("host"), html.alias("html"))).select(
        F.col("host").alias(own_host), F.col("region").alias(region)
    )

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pages, regions in batches:
            yield pd.Series([
                text_in(page, usual) or text_in(page, main_region(page_wrapper(page)))
                for page, usual in zip(pages, regions)
            ], dtype=object)

    sited = pages.select(*kept, site.alias(host))
    return sited.join(regions, F.col(host) == F.col(own_host)).select(
        *kept, extract(html, F.col(region)).alias("main_text")
    )
