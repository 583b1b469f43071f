"""CSV exports fetched from URLs by the executors.

A table of URLs is spread over tasks and each task fetches its URLs with a
timeout, parses the CSV with its header, and yields the rows; a failed
fetch raises (HTTP errors included) unless ``on_error="skip"``.  Missing
cells become NULL, never the text ``nan``.  A task retry fetches again, so
callers should land the result before reusing it.
"""

from __future__ import annotations

import io
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fetch_text(url: str, timeout: float) -> str:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        status = getattr(response, "status", None)
        if status is not None and status >= 400:
            raise OSError(f"{url}: HTTP {status}")
        return response.read().decode("utf-8")


def fetch_csv_urls(urls: DataFrame, columns: list[str], url_col: str = "url",
                   timeout: float = 30.0, on_error: str = "raise", tasks: int | None = None,
                   fetch: Callable[[str, float], str] = fetch_text) -> DataFrame:
    """Rows of the CSV behind each URL, columns named by the header, as text."""
    if on_error not in ("raise", "skip"):
        raise ValueError("on_error must be 'raise' or 'skip'")
    schema = ", ".join(f"`{c}` STRING" for c in columns) + ", source_url STRING"

    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch[url_col]:
                try:
                    text = fetch(url, timeout)
                except Exception:
                    if on_error == "skip":
                        continue
                    raise
                frame = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False,
                                    na_values=[""])
                missing = [c for c in columns if c not in frame.columns]
                if missing:
                    raise ValueError(f"{url}: header lacks {missing}")
                frame = frame[columns].astype(object)
                frame = frame.where(frame.notna(), None)
                frame["source_url"] = url
                yield frame

    spread = urls.select(F.col(url_col)).distinct()
    if tasks:
        spread = spread.repartition(tasks)
    return spread.mapInPandas(fetch_all, schema)
