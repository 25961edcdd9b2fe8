"""Request intake: files of submitted ids, form responses and field choices.

A request is a file of tax ids plus a form response naming the fields the
requester wants.  File and response are linked by the request id, the text
of the file name before its first underscore.  Every pending file is a row,
so one job serves all requests at once.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlab.functions.keys import digits_only, pad_key
from enrichlab.functions.text import parse_selection, request_id_from_name, trim_space
from enrichlab.plans import catalog

REJECT_NO_RESPONSE = "no_response"
REJECT_CONFLICT = "conflicting_responses"
REJECT_NO_ROWS = "no_rows"


def request_manifest(request_rows: DataFrame) -> DataFrame:
    """One row per request file with its time and request id."""
    return (
        request_rows.groupBy("file_name")
        .agg(F.max("modified_at").alias("modified_at"))
        .select("file_name", "modified_at", request_id_from_name("file_name").alias("request_id"))
    )


def latest_request_file(manifest: DataFrame) -> DataFrame:
    """The newest file; among equal times the smallest name (binary order).

    Two global aggregates (each a partial step per task and a tiny merge)
    instead of a sort of the whole manifest.
    """
    newest = manifest.agg(F.max("modified_at").alias("modified_at"))
    tied = manifest.join(newest, "modified_at", "left_semi")
    pick = tied.agg(F.min(F.struct("file_name", "modified_at", "request_id")).alias("r"))
    return pick.select("r.file_name", "r.modified_at", "r.request_id").filter(
        F.col("file_name").isNotNull()
    )


def normalized_request_ids(request_rows: DataFrame, sheet_index: int = 0) -> DataFrame:
    """Each first-sheet cell as a submitted id (its ASCII digits) and a 14-digit key."""
    rows = request_rows.filter(F.col("sheet_index") == F.lit(sheet_index))
    submitted = digits_only("raw_id")
    return rows.select(
        "file_name",
        request_id_from_name("file_name").alias("request_id"),
        "row_no",
        "raw_id",
        submitted.alias("submitted_id"),
        pad_key(submitted).alias("tax_key"),
    )


def form_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its labels parsed from the selection text."""
    return responses.dropDuplicates(["response_id"]).select(
        "response_id",
        "submitted_at",
        trim_space("request_id").alias("request_id"),
        "email",
        parse_selection("selection").alias("labels"),
    )


def _map_literal(mapping: dict[str, str]) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def field_of(label: Column) -> Column:
    """Field named by a label: exact form label, else field or report name ignoring case."""
    exact = F.try_element_at(_map_literal(catalog.label_map()), label)
    by_name = F.try_element_at(_map_literal(catalog.name_map()), F.lower(label))
    return F.coalesce(exact, by_name)


def translate_labels(form: DataFrame) -> DataFrame:
    """One row per (response, label position) with the field it names."""
    exploded = form.select("response_id", F.posexplode("labels").alias("pos", "label"))
    return exploded.select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "label",
        field_of(F.col("label")).alias("field"),
    ).withColumn("known", F.col("field").isNotNull())


def chosen_fields(labels: Column) -> Column:
    """Distinct chosen fields in catalog order; all of them for the select-all label."""
    translated = F.transform(labels, field_of)
    ordered = F.array(*[F.lit(n) for n in catalog.FIELD_NAMES])
    picked = F.filter(ordered, lambda f: F.array_contains(translated, f))
    return F.when(
        F.coalesce(F.array_contains(translated, F.lit(catalog.SELECT_ALL)), F.lit(False)), ordered
    ).otherwise(F.coalesce(picked, F.array().cast("array<string>")))


def unknown_labels(labels: Column) -> Column:
    """Labels naming no field, distinct, in first-seen order."""
    unknown = F.filter(labels, lambda l: field_of(l).isNull())
    return F.coalesce(F.array_distinct(unknown), F.array().cast("array<string>"))


def distinct_answers(responses: DataFrame) -> DataFrame:
    """Responses de-duplicated, with trimmed request ids and raw selection kept."""
    return responses.dropDuplicates(["response_id"]).select(
        "response_id",
        trim_space("request_id").alias("request_id"),
        "email",
        "selection",
        parse_selection("selection").alias("labels"),
    )


def answer_per_request(responses: DataFrame) -> DataFrame:
    """Per request id: count of distinct (email, selection) pairs and one of them."""
    ans = distinct_answers(responses)
    return ans.groupBy("request_id").agg(
        F.count_distinct(F.struct("email", "selection")).alias("n_answers"),
        F.min(F.struct("email", "selection", "labels")).alias("answer"),
    )


def rejects(manifest: DataFrame, request_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Files that cannot be answered, with the first reason that applies.

    Rows read from workbooks have a column `error`, which comes before all other reasons.
    """
    per_request = answer_per_request(responses).select("request_id", "n_answers")
    error = F.max("error") if "error" in request_rows.columns else F.lit(None).cast("string")
    has_rows = request_rows.groupBy("file_name").agg(
        F.max(F.when(F.col("sheet_index") == 0, True)).alias("has_rows"), error.alias("error")
    )
    joined = manifest.join(per_request, "request_id", "left").join(has_rows, "file_name", "left")
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("n_answers").isNull(), F.lit(REJECT_NO_RESPONSE))
        .when(F.col("n_answers") > 1, F.lit(REJECT_CONFLICT))
        .when(F.col("has_rows").isNull(), F.lit(REJECT_NO_ROWS))
    )
    return joined.select("file_name", "request_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def accepted_files(manifest: DataFrame, request_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Files with exactly one usable response and at least one first-sheet row,
    together with that response's e-mail and labels."""
    per_request = answer_per_request(responses).filter(F.col("n_answers") == 1)
    has_rows = request_rows.filter(F.col("sheet_index") == 0).select("file_name").distinct()
    return (
        manifest.join(per_request, "request_id", "inner")
        .join(has_rows, "file_name", "left_semi")
        .select(
            "file_name",
            "modified_at",
            "request_id",
            F.col("answer.email").alias("email"),
            F.col("answer.labels").alias("labels"),
        )
    )


def request_selection(accepted: DataFrame) -> DataFrame:
    """Fields to return and unrecognized labels per accepted file."""
    return accepted.select(
        "file_name",
        "request_id",
        chosen_fields(F.col("labels")).alias("fields"),
        unknown_labels(F.col("labels")).alias("unknown_fields"),
    )


def request_contact(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """(file, e-mail) pairs of the responses belonging to each file."""
    ans = distinct_answers(responses).select("request_id", "email")
    return manifest.join(ans, "request_id", "inner").select("file_name", "request_id", "email").distinct()


def enrich_rows(requests: DataFrame, profile: DataFrame, fields=catalog.FIELD_NAMES) -> DataFrame:
    """Left-join submitted rows to the profile: unmatched rows keep NULL fields.

    Rows without a key can't match and stay out of the join, whose shuffle would
    send them all to one task.
    """
    columns = ["file_name", "row_no", "submitted_id", *fields]
    keyed = requests.where("tax_key IS NOT NULL").join(profile, "tax_key", "left").select(*columns)
    blank = [F.lit(None).cast(profile.schema[f].dataType).alias(f) for f in fields]
    return keyed.unionByName(requests.where("tax_key IS NULL").select(*columns[:3], *blank))


def select_requested(enriched: DataFrame, selection: DataFrame, keep=("file_name", "submitted_id")) -> DataFrame:
    """Blank fields the file did not choose, then keep distinct rows."""
    joined = enriched.join(selection.select("file_name", "request_id", "fields"), "file_name", "inner")
    cols = [
        F.when(F.array_contains("fields", name), F.col(name)).alias(name)
        for name in catalog.FIELD_NAMES
    ]
    return joined.select(*keep, *cols).distinct()


def match_rates(requests: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Per file: rows, matched, unknown and invalid ids, distinct keys."""
    known = master_keys.withColumn("known", F.lit(True))
    keyed = requests.where("tax_key IS NOT NULL").select("file_name", "tax_key").join(known, "tax_key", "left")
    x = keyed.unionByName(requests.where("tax_key IS NULL").select("file_name", "tax_key"), allowMissingColumns=True)
    invalid = F.col("tax_key").isNull()
    unknown = ~invalid & F.col("known").isNull()
    return x.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~invalid & ~unknown, 1)).alias("n_matched"),
        F.count(F.when(unknown, 1)).alias("n_unknown"),
        F.count(F.when(invalid, 1)).alias("n_invalid"),
        F.count_distinct("tax_key").alias("n_distinct_keys"),
    )


def pending_files(manifest: DataFrame, outbox: DataFrame | None) -> DataFrame:
    """Manifest files with no outbox row yet."""
    if outbox is None:
        return manifest
    return manifest.join(outbox.select("file_name"), "file_name", "left_anti")


def union_all(frames) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), frames)
