"""JSON texts keep their digits, and field periods follow the audit log."""

import datetime as dt

from ledgerframe.plans.audit import audit_field_history, audit_json_terms
from ledgerframe.plans.payroll import payroll_items_flat
from ledgerframe.sources.tables import SCHEMAS


def _log(spark, rows):
    """Audit rows made up for the tests: (log_id, record_id, action, new_values, minute)."""
    at = lambda minute: dt.datetime(2025, 1, 1, 0, minute)
    return spark.createDataFrame(
        [(i, "accounts", record, action, None, new, "test", at(minute), None) for i, record, action, new, minute in rows],
        SCHEMAS["audit_log"])


def test_terms_keep_number_text(spark):
    text = r'{"a": 5000.00, "b": "say \"5.0\", 7.0", "c": {"d": [1.50, -2e3], "e": "3.0"}, "f": null, "g9": true}'
    terms = audit_json_terms(_log(spark, [(1, 1, "INSERT", text, 0), (2, 1, "INSERT", '{"a":1} junk', 1)])).collect()
    assert {r.term_key: r.term_value for r in terms} == {
        "a": "5000.00", "b": 'say "5.0", 7.0', "c": '{"d":[1.50,-2e3],"e":"3.0"}', "f": None, "g9": "true"}


def test_last_value_of_a_repeated_key_counts(spark):
    log = _log(spark, [(1, 1, "INSERT", '{"a":1,"b":"x","a":2}', 0), (2, 1, "INSERT", "{}", 1), (3, 1, "INSERT", None, 1)])
    assert {(r.log_id, r.term_key, r.term_value) for r in audit_json_terms(log).collect()} == {(1, "a", "2"), (1, "b", "x")}
    payments = '[{"iin":"1","iin":"2","amount":5}]'
    rows = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "x", payments)], SCHEMAS["payroll_requests"])
    assert [(r.iin, r.amount_text) for r in payroll_items_flat(rows).collect()] == [("2", "5")]


def test_payroll_amounts_keep_their_digits(spark):
    payments = '[{"amount": 9007199254740993.25}, {"amount": 5000.00}, {"amount": "1.005"}, {"amount": 0.00499999999999}, 7.10]'
    rows = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "x", payments)], SCHEMAS["payroll_requests"])
    got = [(r.amount_text, r.amount and str(r.amount)) for r in payroll_items_flat(rows).orderBy("item_pos").collect()]
    assert got[:3] == [("9007199254740993.25", "9007199254740993.25"), ("5000.00", "5000.00"), ("1.005", "1.01")]
    assert got[3][0] == "0.00499999999999" and payroll_items_flat(rows).where("item_pos = 3 AND amount = 0").count() == 1
    assert got[4] == (None, None)


def test_periods_end_at_changes_and_deletions(spark):
    log = _log(spark, [
        (1, 7, "INSERT", '{"status": "new", "note": null}', 0), (2, 7, "UPDATE", '{"status": "new", "note": null}', 1),
        (3, 7, "UPDATE", '{"status": "open"}', 2), (4, 7, "DELETE", None, 3), (5, 7, "INSERT", '{"status": "open"}', 4),
        (6, 8, "UPDATE", '{"status": "new"}', 1), (7, None, "INSERT", '{"status": "lost"}', 1)])
    got = {(r.log_id, r.field_name, r.field_value, r.valid_from.minute, r.valid_to and r.valid_to.minute)
           for r in audit_field_history(log).collect()}
    assert got == {(1, "status", "new", 0, 2), (1, "note", None, 0, 3), (3, "status", "open", 2, 3),
                   (5, "status", "open", 4, None), (6, "status", "new", 1, None)}
