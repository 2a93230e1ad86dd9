"""Saved lookups of postal-code addresses and public holidays.

A lookup maps a key (an 8-digit postal code, or a year) to the answer of an
external service. Saved entries never change or expire; a run asks the
service only for keys its sales need and the lookup lacks, and adds the
answers.

The service is seen as a table of answers, one row per request: ``chave``,
``tentativa`` (attempt 1, 2, ...), ``status`` (HTTP status) and ``corpo``
(body). It comes either from recorded answers or from live requests made by
``request_answers``. ``decide_attempts`` then applies the retry rule to
every key at once as one aggregation: transient statuses are retried up to
``MAX_ATTEMPTS`` attempts, and the first other status decides.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import payloads as P
from ledgerline.schemas import MAX_ATTEMPTS, RETRYABLE_STATUSES

log = logging.getLogger(__name__)


# Asks a service for a key: (status, body).
Fetch = Callable[[str], tuple[int, str]]


class LookupFailure(RuntimeError):
    """A needed key could not be resolved; nothing must be published."""


# ---------------------------------------------------------------- keys


def distinct_postal_codes(clean_sales: DataFrame) -> DataFrame:
    """Distinct non-null postal codes of the clean sales: column ``cep``."""
    return clean_sales.select(F.col("cep_cobranca").alias("cep")).dropna().distinct()


def distinct_years(clean_sales: DataFrame) -> DataFrame:
    """Distinct years of the clean sale dates: column ``ano`` (int)."""
    return clean_sales.select(F.year("data_transacao").cast("int").alias("ano")).dropna().distinct()


def missing_keys(keys: DataFrame, saved: DataFrame, key: str) -> DataFrame:
    """Keys not yet in the saved lookup (a saved not-found entry is known)."""
    return keys.join(saved.select(key), key, "left_anti")


def missing_lookup_keys(clean_sales: DataFrame, addresses: DataFrame, holidays: DataFrame) -> DataFrame:
    """Postal codes (tipo 'cep') and years (tipo 'ano', as text) of the clean
    sales that the saved lookups lack, from one scan of the sales."""
    entry = lambda tipo, chave: F.struct(F.lit(tipo).alias("tipo"), chave.cast("string").alias("chave"))
    both = F.array(entry("cep", F.col("cep_cobranca")), entry("ano", F.year("data_transacao")))
    keys = clean_sales.select(F.explode(both).alias("_key")).select("_key.*").dropna().distinct()
    saved = addresses.select(entry("cep", F.col("cep")).alias("_key")).unionByName(holidays.select(entry("ano", F.col("ano")).alias("_key")))
    return keys.join(saved.select("_key.*"), ["tipo", "chave"], "left_anti")


# ---------------------------------------------------------------- answers


def decide_attempts(
    keys: DataFrame,
    answers: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    retryable: list[int] | None = None,
) -> DataFrame:
    """Outcome of asking the service for every key in ``keys`` (column
    ``chave``).

    Attempt k gets the answer with ``tentativa`` k; a key with no recorded
    answer for an attempt gets 404. Retryable statuses lead to the next
    attempt; the first other status decides. Output: chave, status (null
    when every attempt failed), tentativas (attempts used), corpo.

    One aggregation over the answers of the asked keys; per key it keeps at
    most ``max_attempts`` attempt numbers, so no group grows with the data.
    """
    retryable = RETRYABLE_STATUSES if retryable is None else retryable
    asked = answers.filter(F.col("tentativa").between(1, max_attempts)).join(keys.select("chave"), "chave", "left_semi")
    final = ~F.col("status").isin(retryable)
    per_key = asked.groupBy("chave").agg(
        F.min(F.when(final, F.struct("tentativa", "status", "corpo"))).alias("_first_final"),
        F.collect_set("tentativa").alias("_tries"),
    )
    gap = F.array_min(
        F.array_except(F.sequence(F.lit(1), F.lit(max_attempts)), F.coalesce("_tries", F.array().cast("array<int>")))
    )
    decided_at = F.col("_first_final.tentativa")
    attempt = F.least(decided_at, gap)
    return (
        keys.select("chave")
        .join(per_key, "chave", "left")
        .select(
            "chave",
            F.when(attempt.isNull(), F.lit(None).cast("int"))
            .when(attempt == decided_at, F.col("_first_final.status"))
            .otherwise(F.lit(404))
            .alias("status"),
            F.coalesce(attempt, F.lit(max_attempts)).cast("int").alias("tentativas"),
            F.when(attempt == decided_at, F.col("_first_final.corpo")).alias("corpo"),
        )
    )


def request_answers(
    keys: DataFrame,
    fetch: Fetch,
    partitions: int = 4,
    max_attempts: int = MAX_ATTEMPTS,
    retryable: list[int] | None = None,
    backoff_seconds: float = 1.0,
    min_interval_seconds: float = 0.0,
) -> DataFrame:
    """Ask a live service for every key and record each request as an
    answer row (chave, tentativa, status, corpo), for ``decide_attempts``.

    ``fetch(key) -> (status, body)`` runs on executors; at most
    ``partitions`` tasks call the service at once, each waiting
    ``min_interval_seconds`` between calls and backing off exponentially
    (``backoff_seconds`` * 2^(k-1)) before retrying a transient status.
    A network error counts as status 503.
    """
    retryable = set(RETRYABLE_STATUSES if retryable is None else retryable)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key in batch["chave"]:
                for attempt in range(1, max_attempts + 1):
                    if min_interval_seconds:
                        time.sleep(min_interval_seconds)
                    try:
                        status, body = fetch(key)
                    except Exception as exc:  # network failure: transient
                        status, body = 503, f"{type(exc).__name__}: {exc}"
                    rows.append((key, attempt, int(status), body if body is not None else ""))
                    if status not in retryable:
                        break
                    if attempt < max_attempts and backoff_seconds:
                        time.sleep(backoff_seconds * 2 ** (attempt - 1))
            yield pd.DataFrame(rows, columns=["chave", "tentativa", "status", "corpo"])

    schema = "chave string, tentativa int, status int, corpo string"
    return keys.select("chave").repartition(partitions).mapInPandas(ask, schema)


def http_fetcher(url_template: str, timeout_seconds: float = 10.0) -> Fetch:
    """``fetch`` for ``request_answers``: GET ``url_template.format(key)``.
    Retries are done by the caller, so the HTTP client does none."""

    def fetch(key: str) -> tuple[int, str]:
        import requests

        response = requests.get(url_template.format(key), timeout=timeout_seconds)
        return response.status_code, response.text

    return fetch


# ---------------------------------------------------------------- addresses


def resolve_addresses(missing: DataFrame, answers: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Address rows of missing postal codes (column ``cep``): cep, status
    (200 or 404), tentativas, cidade, uf, bairro, and ``falha``, the reason
    when the key cannot be resolved (a non-retryable status other than 200
    and 404, all attempts failed, or a 200 body that is not a JSON object),
    else null."""
    decided = decide_attempts(missing.select(F.col("cep").alias("chave")), answers, max_attempts)
    fields = P.address_fields("corpo")
    valid = P.is_json_object("corpo")
    failure = (
        F.when(F.col("status").isNull(), F.lit("every attempt failed"))
        .when(~F.col("status").isin(200, 404), F.concat(F.lit("status "), F.col("status").cast("string")))
        .when((F.col("status") == 200) & ~valid, F.lit("body is not a JSON object"))
    )
    ok = F.col("status") == 200
    return decided.select(
        F.col("chave").alias("cep"),
        "status",
        "tentativas",
        F.when(ok, fields["cidade"]).alias("cidade"),
        F.when(ok, fields["uf"]).alias("uf"),
        F.when(ok, fields["bairro"]).alias("bairro"),
        failure.alias("falha"),
    )


def address_answers(answers: DataFrame) -> DataFrame:
    """Fields of every successful address answer: cep, tentativa,
    corpo_valido, cidade, uf, bairro (three nulls for an invalid body)."""
    ok = answers.filter(F.col("status") == 200)
    fields = P.address_fields("corpo")
    valid = P.is_json_object("corpo")
    return ok.select(
        F.col("chave").alias("cep"),
        "tentativa",
        valid.alias("corpo_valido"),
        F.when(valid, fields["cidade"]).alias("cidade"),
        F.when(valid, fields["uf"]).alias("uf"),
        F.when(valid, fields["bairro"]).alias("bairro"),
    )


# ---------------------------------------------------------------- holidays


def resolve_holidays(missing: DataFrame, answers: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Holiday sets of missing years (column ``ano``): ano, tentativas, datas
    (distinct ISO dates, sorted) and ``falha``, the reason when the year
    cannot be resolved (any final status but 200, 404 included, all attempts
    failed, a body that is not a JSON array, or an item without a date)."""
    decided = decide_attempts(missing.select(F.col("ano").cast("string").alias("chave")), answers, max_attempts)
    failure = (
        F.when(F.col("status").isNull(), F.lit("every attempt failed"))
        .when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(~P.holiday_dates_valid("corpo"), F.lit("body is not a JSON array of dated items"))
    )
    return decided.select(
        F.col("chave").cast("int").alias("ano"),
        "tentativas",
        F.when(F.col("status") == 200, P.holiday_date_set("corpo")).alias("datas"),
        failure.alias("falha"),
    )


def holiday_answers(answers: DataFrame) -> DataFrame:
    """Date sets of every successful holiday answer: ano, tentativa,
    corpo_valido, datas (null when invalid)."""
    ok = answers.filter(F.col("status") == 200)
    return ok.select(
        F.col("chave").cast("int").alias("ano"),
        "tentativa",
        P.holiday_dates_valid("corpo").alias("corpo_valido"),
        P.holiday_date_set("corpo").alias("datas"),
    )


# ---------------------------------------------------------------- checks


def fail_on_unresolved(resolved: DataFrame, key: str, what: str) -> None:
    """Raise ``LookupFailure`` naming a few failed keys when any key failed.
    One aggregate; only up to five failed keys reach the driver."""
    failed = resolved.filter(F.col("falha").isNotNull())
    row = failed.agg(F.count("*").alias("n")).first()
    if row["n"]:
        examples = [f"{r[key]} ({r['falha']})" for r in failed.select(key, "falha").limit(5).collect()]
        raise LookupFailure(f"{row['n']} {what} could not be resolved, e.g. {', '.join(examples)}")


def retry_rounds(answers: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Resolve every key of the answer table in rounds: round k sends
    attempt k for the keys still open. Output: cep, rodadas, resultado (the
    closing status as text, or 'falha' after ``max_attempts`` transient
    answers) and valido (for '200', whether the body is a JSON object)."""
    keys = answers.select("chave").distinct()
    decided = decide_attempts(keys, answers, max_attempts)
    result = F.coalesce(F.col("status").cast("string"), F.lit("falha"))
    return decided.select(
        F.col("chave").alias("cep"),
        F.col("tentativas").alias("rodadas"),
        result.alias("resultado"),
        F.when(F.col("status") == 200, P.is_json_object("corpo")).alias("valido"),
    )


def extend_lookup(saved: DataFrame, resolved: DataFrame) -> DataFrame:
    """Saved entries unchanged plus the newly resolved ones (disjoint keys)."""
    return saved.unionByName(resolved.select(*saved.columns))


__all__ = [
    "LookupFailure",
    "address_answers",
    "decide_attempts",
    "distinct_postal_codes",
    "distinct_years",
    "extend_lookup",
    "fail_on_unresolved",
    "holiday_answers",
    "http_fetcher",
    "missing_keys",
    "missing_lookup_keys",
    "request_answers",
    "resolve_addresses",
    "resolve_holidays",
    "retry_rounds",
]
