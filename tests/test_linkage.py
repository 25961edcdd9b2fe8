"""Businesses kept twice are found without labels, and others stay apart."""

from enrichlab.operators import linkage
from enrichlab.operators.linkage import FIELDS, candidate_pairs, duplicate_records, learn_patterns

COLUMNS = "id string, legal_name string, " + ", ".join(f"{f} string" for f in FIELDS)


def _record(i, **changed):
    """A made-up business."""
    own = {
        "id": f"{i:04d}", "legal_name": f"Casa {i % 50} Foods Ltda", "trade_name": f"Grill {i}", "contacts": f"a{i}@x", "street": f"Rua {i}",
        "street_number": str(i), "postcode": f"{i:08d}", "district": f"D{i % 7}", "city": f"C{i % 11}", "segment": f"S{i % 3}", "sub_segment": None,
    } | changed
    return tuple(own[c.split()[0]] for c in COLUMNS.split(", "))


def test_planted_duplicates_are_found(spark):
    rows = [_record(i) for i in range(400)]
    rows += [_record(i, id=f"X{i:04d}", legal_name=f"CASA  {i % 50} foods", street=None, postcode=None, street_number="") for i in range(0, 100, 5)]
    rows += [_record(i, id=f"Y{i:04d}", trade_name="New name", contacts=None) for i in range(200, 240, 4)]
    got = {(r.id_a, r.id_b) for r in duplicate_records(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {(f"{i:04d}", f"X{i:04d}") for i in range(0, 100, 5)} | {(f"{i:04d}", f"Y{i:04d}") for i in range(200, 240, 4)}


def test_a_common_name_gives_few_pairs(spark):
    rows = [_record(i, legal_name="Casa Ltda", city="C", trade_name="Grill", contacts="a@x") for i in range(1000)]
    pairs = candidate_pairs(spark.createDataFrame(rows, COLUMNS))
    assert pairs.count() < 10 * linkage.NEIGHBOURS * 1000 and pairs.where("a.id >= b.id").isEmpty()


def test_nothing_to_learn_from(spark):
    assert learn_patterns({}, {}) == {}
    assert duplicate_records(spark.createDataFrame([], COLUMNS)).collect() == []
    assert duplicate_records(spark.createDataFrame([("1", *[None] * 10), ("2", *[None] * 10)], COLUMNS)).collect() == []


def test_pairs_are_shuffled_without_their_fields(spark):
    pairs = candidate_pairs(spark.createDataFrame([_record(i, contacts="a@x") for i in range(3)], COLUMNS))
    assert pairs.dtypes == [("a", "struct<id:string>"), ("b", "struct<id:string>"), ("pattern", "string")]
    assert pairs.count() == 3
