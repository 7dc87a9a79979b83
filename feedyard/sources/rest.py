"""Fan out one request per key to a JSON REST API, spread over Spark tasks.

``HttpShopApi`` calls ``{base_url}/{api_key}/diaper/api/v1.0/items/{shop}`` for
every shop of a DataFrame.  Keys are repartitioned so requests spread over
tasks; each request has a timeout and is retried after a delay.  The shop name
is percent-encoded as one path segment (a space is ``%20``, ``/`` is ``%2F``).
The API key is read from an environment variable on the executors and never
appears in rows, logs or error messages.  With ``finished``, a shared folder, each
good reply is kept there as soon as it arrives.  A task that Spark reruns after
losing an executor, or a call made again after a failure, then asks only the
shops that have not answered yet.  Without it, land the result before using it twice.

``RecordedShopApi`` answers the same calls from a table of recorded replies
(one row per call made earlier), which is how a run is replayed or tested
without a network.  The live fan-out returns ``shop_name, attempts,
status_code, body``; the replay returns ``shop_name, response_id, body`` (the
recorded reply's id), or ``fetch_with_retries`` for a replay with retries.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard import session
from feedyard.functions import json_values as jv
from feedyard.operators.versions import earliest, latest
from feedyard.sources.replies import ReplyStore

REPLY_SCHEMA = "shop_name string, attempts int, status_code int, body string"
API_PATH = "diaper/api/v1.0"


def item_url(base_url: str, api_key: str, shop: str) -> str:
    """URL of a shop's items; the shop name is one percent-encoded path segment."""
    if shop is None:
        raise ValueError("shop name is null")
    return "/".join([base_url.rstrip("/"), urllib.parse.quote(api_key, safe=""), API_PATH, "items",
                     urllib.parse.quote(shop, safe="")])


def _urllib_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def _is_success(status: int | None, body: str | None) -> bool:
    if status != 200 or body is None:
        return False
    try:
        doc = json.loads(body)
    except ValueError:
        return False
    return isinstance(doc, dict) and isinstance(doc.get("items"), list)


class HttpShopApi:
    """Live fan-out over HTTP from executor tasks."""

    def __init__(
        self,
        base_url: str,
        api_key_env: str = "SHOP_API_KEY",
        timeout: float = 10.0,
        retries: int = 2,
        delay: float = 1.0,
        partitions: int = 64,
        get: Callable[[str, float], tuple[int | None, str | None]] | None = None,
        finished: str | None = None,
    ):
        self.base_url = base_url
        self.api_key_env = api_key_env
        self.timeout = timeout
        self.retries = retries
        self.delay = delay
        self.partitions = partitions
        self.get = get or _urllib_get
        self.finished = finished

    def _fetch_batches(self):
        base, env, timeout, retries, delay, get, finished = (
            self.base_url, self.api_key_env, self.timeout, self.retries, self.delay, self.get, self.finished)

        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            key = os.environ.get(env)
            if not key:
                raise RuntimeError(f"the environment variable {env} with the API key is not set on this executor")
            store = ReplyStore(finished) if finished else None
            for b in batches:
                out = []
                for shop in b["shop_name"]:
                    if store and (kept := store.get(shop)):
                        out.append((shop, *kept))
                        continue
                    status, body, attempt = None, None, 0
                    while True:
                        attempt += 1
                        try:
                            status, body = get(item_url(base, key, shop), timeout)
                        except Exception:
                            # The message may contain the URL and with it the key: drop it.
                            status, body = None, None
                        if _is_success(status, body) or attempt > retries:
                            break
                        time.sleep(delay * attempt)
                    if store and _is_success(status, body):
                        store.put(shop, (attempt, status, body))
                    out.append((shop, attempt, status, body))
                yield pd.DataFrame(out, columns=["shop_name", "attempts", "status_code", "body"])

        return fetch

    def fetch_items(self, shops: DataFrame) -> DataFrame:
        """One reply per distinct shop: the first success, or the last failure after retries."""
        keys = shops.select("shop_name").where(F.col("shop_name").isNotNull()).distinct()
        return keys.repartition(self.partitions).mapInPandas(self._fetch_batches(), REPLY_SCHEMA)


class RecordedShopApi:
    """Replays the items endpoint from a table of recorded calls.

    ``responses`` has ``response_id, shop_name, requested_at, status_code,
    body``; a later reply supersedes an earlier one.
    """

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def latest_object_reply(self) -> DataFrame:
        """Per shop, the latest reply with status 200 whose body is a JSON object (ties: larger id)."""
        ok = self.responses.where(
            (F.col("status_code") == 200) & F.coalesce(jv.is_object(jv.parse(F.col("body"))), F.lit(False))
        ).select("shop_name", "requested_at", "response_id", "body")
        return latest(ok, "shop_name", ["requested_at", "response_id"])

    def fetch_items(self, shops: DataFrame) -> DataFrame:
        """One row per listed shop: its latest usable reply, or NULLs when it never gave one."""
        keys = shops.select("shop_name").distinct()
        replies = self.latest_object_reply().select("shop_name", "response_id", "body")
        return keys.join(replies, "shop_name", "left")

    def fetch_with_retries(self, shops: DataFrame, retries: int, delay_seconds: float = 0.0) -> DataFrame:
        """Replay each listed shop's calls as a first attempt and up to ``retries`` retries.

        The first attempt is the shop's first recorded call.  After a failed
        attempt, the retry is the next recorded call made at least
        ``delay_seconds`` later.  The shop succeeds at the first successful
        attempt.  Columns: shop_name, attempts, succeeded, response_id,
        requested_at, body (the reply of the successful attempt).

        Each attempt is one round of a join and an earliest-per-shop
        aggregate (combined on the map side, so a shop called a million
        times is no hot spot); there are at most ``1 + retries`` rounds.  They
        read narrow rows in which bodies are already judged; the bodies of
        successful attempts are joined at the end.
        """
        keys = shops.select("shop_name").distinct()
        body = jv.parse(F.col("body"))
        ok = (F.col("status_code") == 200) & jv.as_array(jv.field(body, "items")).isNotNull()
        calls = self.responses.join(keys, "shop_name", "left_semi").select(
            "shop_name", "requested_at", "response_id", F.coalesce(ok, F.lit(False)).alias("ok")
        )
        calls = session.checkpointed(calls)
        delay = int(delay_seconds * 1_000_000)
        attempt = earliest(calls, "shop_name", ["requested_at", "response_id"]).withColumn("attempts", F.lit(1))
        settled = None
        for n in range(2, retries + 2):
            done = attempt.where("ok")
            settled = done if settled is None else settled.unionByName(done)
            failed = attempt.where(~F.col("ok")).select(
                "shop_name", F.col("requested_at").alias("_t"), F.col("response_id").alias("_id"), "attempts"
            )
            later = calls.join(failed, "shop_name").where(
                (F.unix_micros("requested_at") >= F.unix_micros("_t") + F.lit(delay))
                & (F.struct("requested_at", "response_id") > F.struct("_t", "_id"))
            )
            retried = earliest(later.select(*calls.columns), "shop_name", ["requested_at", "response_id"])
            # Shops with no later call stay at their failed attempt.
            stuck = failed.join(retried.select("shop_name"), "shop_name", "left_anti").select(
                "shop_name", F.col("_t").alias("requested_at"), F.col("_id").alias("response_id"),
                F.lit(False).alias("ok"), "attempts",
            )
            settled = settled.unionByName(stuck)
            attempt = session.checkpointed(retried.withColumn("attempts", F.lit(n)))
        last = attempt if settled is None else settled.unionByName(attempt)
        bodies = self.responses.select(F.col("response_id").alias("_answer"), "body")
        answer = F.when(F.col("ok"), F.col("response_id")) == F.col("_answer")
        out = keys.join(last, "shop_name", "left").join(bodies, answer, "left")
        succeeded = F.coalesce(F.col("ok"), F.lit(False))
        return out.select(
            "shop_name",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
            succeeded.alias("succeeded"),
            F.when(succeeded, F.col("response_id")).alias("response_id"),
            F.when(succeeded, F.col("requested_at")).alias("requested_at"),
            F.when(succeeded, F.col("body")).alias("body"),
        )
