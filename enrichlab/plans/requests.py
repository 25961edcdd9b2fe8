"""Jobs over request files and form responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.operators import corrections, lookups, profile
from enrichlab.operators import requests as rq
from enrichlab.plans import catalog
from enrichlab.plans.features import KEY_SQL
from enrichlab.plans.profile import ENTITY_KEYS_SQL, ENTITY_PROFILE_SQL
from enrichlab.plans.run import feature_params
from enrichlab.sources import inbox
from enrichlab.sources.tables import Tables


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request files with their time and request id."""
    return rq.request_manifest(Tables(spark, data_dir).request_rows)


MANIFEST_SQL = """SELECT file_name, max(modified_at) AS modified_at,
  CASE WHEN strpos(file_name, '_') > 0 THEN split_part(file_name, '_', 1) ELSE file_name END AS request_id
FROM request_rows GROUP BY file_name"""
REQUEST_MANIFEST_SQL = MANIFEST_SQL


def latest_request_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest request file (ties: smallest name)."""
    return rq.latest_request_file(request_manifest(spark, data_dir))


LATEST_REQUEST_FILE_SQL = f"SELECT * FROM ({MANIFEST_SQL}) ORDER BY modified_at DESC, file_name ASC LIMIT 1"


def request_ids_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-sheet cells as submitted ids and 14-digit keys."""
    return rq.normalized_request_ids(Tables(spark, data_dir).request_rows).select(
        "file_name", "request_id", "row_no", "raw_id", "submitted_id", "tax_key"
    )


REQUEST_IDS_SQL = f"""SELECT file_name,
  CASE WHEN strpos(file_name, '_') > 0 THEN split_part(file_name, '_', 1) ELSE file_name END AS request_id,
  row_no, raw_id, regexp_replace(raw_id, '[^0-9]', '', 'g') AS submitted_id, {KEY_SQL.format(c='raw_id')} AS tax_key
FROM request_rows WHERE sheet_index = 0"""
REQUEST_IDS_NORMALIZED_SQL = REQUEST_IDS_SQL


def form_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with their selection parsed into labels."""
    return rq.form_responses(Tables(spark, data_dir).responses)


FORM_RESPONSES_SQL = r"""
SELECT DISTINCT response_id, submitted_at, regexp_replace(request_id, '^\s+|\s+$', '', 'g') AS request_id, email,
  CASE WHEN selection IS NULL THEN NULL ELSE
    list_filter(list_transform(string_split(translate(selection, '[]', ''), ','),
      lambda x: regexp_replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g')), lambda x: length(x) > 0) END AS labels
FROM responses
"""


def translate_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chosen label with the profile field it names."""
    return rq.translate_labels(form_responses(spark, data_dir))


def _values(mapping: dict[str, str]) -> str:
    def q(s):
        return "'" + s.replace("'", "''") + "'"

    return ", ".join(f"({q(k)}, {q(v)})" for k, v in mapping.items())


TRANSLATE_FIELD_LABELS_SQL = f"""
WITH f AS ({FORM_RESPONSES_SQL}),
x AS (SELECT response_id, unnest(labels) AS label, generate_subscripts(labels, 1) AS position FROM f),
lm AS (SELECT * FROM (VALUES {_values(catalog.label_map())}) v(label, field)),
nm AS (SELECT * FROM (VALUES {_values(catalog.name_map())}) v(name, field))
SELECT x.response_id, CAST(x.position AS INTEGER) AS position, x.label, coalesce(lm.field, nm.field) AS field,
       coalesce(lm.field, nm.field) IS NOT NULL AS known
FROM x LEFT JOIN lm ON x.label = lm.label LEFT JOIN nm ON lower(x.label) = nm.name
"""


ANSWERS_SQL = r"""SELECT DISTINCT response_id, regexp_replace(request_id, '^\s+|\s+$', '', 'g') AS request_id, email, selection FROM responses"""

REJECTS_SQL = f"""
WITH m AS ({MANIFEST_SQL}),
a AS (SELECT request_id, count(DISTINCT (email, selection)) AS n FROM ({ANSWERS_SQL}) GROUP BY request_id),
r AS (SELECT DISTINCT file_name FROM request_rows WHERE sheet_index = 0)
SELECT m.file_name, m.request_id,
  CASE WHEN a.n IS NULL THEN 'no_response' WHEN a.n > 1 THEN 'conflicting_responses'
       WHEN r.file_name IS NULL THEN 'no_rows' END AS reason
FROM m LEFT JOIN a USING (request_id) LEFT JOIN r USING (file_name)
WHERE a.n IS NULL OR a.n > 1 OR r.file_name IS NULL
"""

def request_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail of the form response of each request file."""
    t = Tables(spark, data_dir)
    return rq.request_contact(rq.request_manifest(t.request_rows), t.responses)


REQUEST_CONTACT_SQL = f"""
SELECT DISTINCT m.file_name, m.request_id, a.email FROM ({MANIFEST_SQL}) m JOIN ({ANSWERS_SQL}) a USING (request_id)
"""


def _accepted(t: Tables) -> DataFrame:
    return rq.accepted_files(rq.request_manifest(t.request_rows), t.request_rows, t.responses)


def request_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields to return and unrecognized labels per answerable request file."""
    return rq.request_selection(_accepted(Tables(spark, data_dir)))


def request_workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted ids of every uploaded workbook, and each workbook that can't be read."""
    return inbox.scan_requests(Tables(spark, data_dir).request_workbooks)


def response_workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form's exported answers, and each export that can't be read."""
    return inbox.scan_responses(Tables(spark, data_dir).response_workbooks)


def request_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request file: matched, unknown and invalid submitted ids."""
    t = Tables(spark, data_dir)
    return rq.match_rates(rq.normalized_request_ids(t.request_rows), lookups.master_keys(t.entities))


REQUEST_MATCH_RATES_SQL = f"""
WITH r AS ({REQUEST_IDS_SQL}), k AS ({ENTITY_KEYS_SQL})
SELECT r.file_name, count(*) AS n_rows,
  count(*) FILTER (WHERE r.tax_key IS NOT NULL AND k.tax_key IS NOT NULL) AS n_matched,
  count(*) FILTER (WHERE r.tax_key IS NOT NULL AND k.tax_key IS NULL) AS n_unknown,
  count(*) FILTER (WHERE r.tax_key IS NULL) AS n_invalid,
  count(DISTINCT r.tax_key) AS n_distinct_keys
FROM r LEFT JOIN k ON r.tax_key = k.tax_key GROUP BY r.file_name
"""


def suggest_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master keys one typing slip away from submitted ids that match no business."""
    t = Tables(spark, data_dir)
    return corrections.suggest_keys(rq.normalized_request_ids(t.request_rows), lookups.master_keys(t.entities))


SUGGEST_TAX_IDS_SQL = f"""
WITH r AS ({REQUEST_IDS_SQL}), k AS ({ENTITY_KEYS_SQL}),
u AS (SELECT submitted_id, count(*) AS n_rows FROM r
      WHERE submitted_id != '' AND (tax_key IS NULL OR tax_key NOT IN (SELECT tax_key FROM k)) GROUP BY submitted_id),
w AS (SELECT tax_key, right(tax_key, CAST(n AS INTEGER)) AS written FROM k, range(1, 15) x(n)
      WHERE n >= length(ltrim(tax_key, '0'))),
f AS (SELECT DISTINCT u.submitted_id, w.tax_key AS suggested_key, u.n_rows FROM u, w
      WHERE abs(length(w.written) - length(u.submitted_id)) <= 1 AND damerau_levenshtein(w.written, u.submitted_id) = 1)
SELECT submitted_id, suggested_key, count(*) OVER (PARTITION BY submitted_id) AS n_suggestions, n_rows FROM f
"""


def requested_profile(t: Tables, p, requests: DataFrame, fields=catalog.FIELD_NAMES) -> DataFrame:
    """The profile restricted to the submitted keys, all 42 columns present.

    Fields outside `fields` are typed NULL columns, so lookups no request
    needs are never joined.
    """
    fields = list(fields)
    keys = requests.select("tax_key").filter(F.col("tax_key").isNotNull()).distinct()
    prof = profile.entity_profile(t, p, fields=fields, keys=keys)
    cols = [
        F.col(f.name) if f.name in fields else F.lit(None).cast(f.dtype).alias(f.name)
        for f in catalog.FIELDS
    ]
    return prof.select("tax_key", *cols)


def enrich_request_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every first-sheet submitted id matched to the profile; unmatched rows keep NULL fields."""
    t = Tables(spark, data_dir)
    reqs = rq.normalized_request_ids(t.request_rows)
    prof = requested_profile(t, feature_params(spark, as_of), reqs)
    return rq.enrich_rows(reqs, prof)


FIELDS_SQL = ", ".join(f"p.{n}" for n in catalog.FIELD_NAMES)

ENRICH_REQUEST_ROWS_SQL = f"""
WITH r AS ({REQUEST_IDS_SQL}), p AS ({ENTITY_PROFILE_SQL})
SELECT r.file_name, r.row_no, r.submitted_id, {FIELDS_SQL} FROM r LEFT JOIN p ON r.tax_key = p.tax_key
"""


def prepared_requests(t: Tables, rows: DataFrame, pending: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted files, their selection, their first-sheet rows), each computed once.

    These per-run relations are small next to the sales facts but feed
    several branches of the enrichment plan; a reliable checkpoint in the
    shared folder keeps the plan from re-deriving them per branch.
    """
    accepted = rq.accepted_files(pending, rows, t.responses).checkpoint(eager=True)
    selection = rq.request_selection(accepted)
    reqs = (
        rq.normalized_request_ids(rows)
        .join(accepted.select("file_name"), "file_name", "left_semi")
        .checkpoint(eager=True)
    )
    return accepted, selection, reqs


def select_requested_fields(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Final enriched rows per file: unchosen fields blanked, identical rows removed."""
    from enrichlab.session import checkpoint_root

    checkpoint_root(spark)
    t = Tables(spark, data_dir)
    _, selection, reqs = prepared_requests(t, t.request_rows, rq.request_manifest(t.request_rows))
    prof = requested_profile(t, feature_params(spark, as_of), reqs)
    return rq.select_requested(rq.enrich_rows(reqs, prof), selection)


_ALL_FIELDS_SQL = "[" + ", ".join(f"'{n}'" for n in catalog.FIELD_NAMES) + "]"

REQUEST_SELECTION_SQL = f"""
WITH m AS ({MANIFEST_SQL}),
a AS (SELECT request_id, count(DISTINCT (email, selection)) AS n, min(response_id) AS rid FROM ({ANSWERS_SQL}) GROUP BY request_id),
r AS (SELECT DISTINCT file_name FROM request_rows WHERE sheet_index = 0),
acc AS (SELECT m.file_name, m.request_id, a.rid FROM m JOIN a USING (request_id) JOIN r USING (file_name) WHERE a.n = 1),
tl AS ({TRANSLATE_FIELD_LABELS_SQL}),
fs AS (SELECT response_id, list(field) FILTER (WHERE field IS NOT NULL) AS fl FROM tl GROUP BY response_id),
uk AS (SELECT response_id, list(label ORDER BY pos) AS unk
       FROM (SELECT response_id, label, min(position) AS pos FROM tl WHERE NOT known GROUP BY response_id, label)
       GROUP BY response_id)
SELECT acc.file_name, acc.request_id,
  CASE WHEN list_contains(coalesce(fs.fl, []), '*') THEN {_ALL_FIELDS_SQL}
       ELSE list_filter({_ALL_FIELDS_SQL}, lambda x: list_contains(coalesce(fs.fl, []), x)) END AS fields,
  coalesce(uk.unk, []) AS unknown_fields
FROM acc LEFT JOIN fs ON acc.rid = fs.response_id LEFT JOIN uk ON acc.rid = uk.response_id
"""

SELECT_REQUESTED_FIELDS_SQL = f"""
WITH e AS ({ENRICH_REQUEST_ROWS_SQL}), s AS ({REQUEST_SELECTION_SQL})
SELECT DISTINCT e.file_name, e.submitted_id, """ + ", ".join(
    f"CASE WHEN list_contains(s.fields, '{n}') THEN e.{n} END AS {n}" for n in catalog.FIELD_NAMES
) + """
FROM e JOIN s USING (file_name)
"""
