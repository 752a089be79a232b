"""Client for the league platform's REST API, with requests distributed across executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib import request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    from_json,
    inline,
    lit,
    timestamp_millis,
    url_encode,
)
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from rosterlake.functions.documents import extract_json_records
from rosterlake.session import materialize
from rosterlake.sources.landing import explode_catalog_entries
from rosterlake.sources.schemas import SCHEMAS

# Each feed's path template, relative to the base URL, and the columns supplying its parameters.
ENDPOINTS = {
    "season_state": ("state/%s", ["sport"]),
    "player_docs": ("players/%s", ["sport"]),
    "leagues": ("league/%s", ["league_id"]),
    "league_users": ("league/%s/users", ["league_id"]),
    "rosters": ("league/%s/rosters", ["league_id"]),
    "matchups": ("league/%s/matchups/%s", ["league_id", "week"]),
    "league_transactions": ("league/%s/transactions/%s", ["league_id", "week"]),
    "brackets": ("league/%s/%s_bracket", ["league_id", "side"]),
}


@dataclass(frozen=True)
class Api:
    """Rate-limited REST client that retries with exponential backoff.

    `url` must contain a `{path}` placeholder, as in `https://host.example/v1/{path}`. At most
    `connections` requests run concurrently, and each waits `pause` seconds before it is sent.
    """

    url: str
    sport: str = "nfl"
    connections: int = 4
    pause: float = 0.1
    attempts: int = 5
    timeout: float = 60.0

    def fetch(
        self, feed: str, requests: DataFrame, schema_ddl: str | None = None
    ) -> DataFrame:
        """Fetch the feed's records for each row of `requests`. Missing resources yield no rows.

        Rows follow the feed's schema, or `schema_ddl` if given, plus the raw record as `payload`.
        Responses are materialized before parsing, so reading the result repeats no API calls.
        """
        if "{path}" not in self.url:
            raise ValueError("the url needs a {path} placeholder")
        path, keys = ENDPOINTS[feed]
        template = self.url.replace("%", "%%").replace("{path}", path)
        url = format_string(
            template, *[url_encode(col(key).cast("string")) for key in keys]
        )
        urls = requests.withColumn("sport", lit(self.sport)).select(
            *keys, url.alias("url")
        )
        responses = materialize(
            self._download(urls.repartition(self.connections, "url"))
        )
        if feed == "player_docs":
            return explode_catalog_entries(responses)
        return _parse_responses(
            responses, StructType.fromDDL(schema_ddl or SCHEMAS[feed])
        )

    def caller(self) -> Callable[[str], str | None]:
        """Build a function that returns a URL's response body, or None for a 404 or JSON null.

        The function is a closure so it is serialized by value; executors don't need this package.
        """
        base_delay = self.pause
        max_attempts = self.attempts
        timeout = self.timeout

        def fetch_url(url: str, attempt: int = 1) -> str | None:
            time.sleep(base_delay * 4 ** (attempt - 1))
            try:
                with request.urlopen(url, timeout=timeout) as response:
                    body = response.read().decode()
                return None if body.strip() == "null" else body
            except (OSError, HTTPException) as error:
                if getattr(error, "code", None) == HTTPStatus.NOT_FOUND:
                    return None
                if attempt >= max_attempts:
                    raise
                return fetch_url(url, attempt + 1)

        return fetch_url

    def _download(self, urls: DataFrame) -> DataFrame:
        fetch_url = self.caller()

        def download(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Responses can be large, so yield each one as its own batch.
            for batch in batches:
                for i, url in enumerate(batch["url"]):
                    yield batch.iloc[[i]].assign(
                        body=fetch_url(url), fetched_at=datetime.now(UTC)
                    )

        schema = (
            StructType([*urls.schema])
            .add("body", "string")
            .add("fetched_at", "timestamp")
        )
        return urls.mapInPandas(download, schema)


def _parse_responses(responses: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON object or array bodies into rows, taking league and week from the request."""
    payload_fields = [field for field in schema if field.name not in responses.columns]
    # The API returns timestamps as epoch milliseconds.
    ts_cols = [
        field.name for field in payload_fields if field.dataType == TimestampType()
    ]
    raw_fields = [
        StructField(f.name, LongType()) if f.name in ts_cols else f
        for f in payload_fields
    ]
    record = from_json("payload", StructType(raw_fields), {"mode": "FAILFAST"})
    return (
        responses.withColumn("payload", explode(extract_json_records(col("body"))))
        .select("*", inline(array(record)))
        .withColumns({name: timestamp_millis(name) for name in ts_cols})
        .select(*schema.names, "payload")
    )
