"""A stored mart refreshed in place, and its audit against the raw logs."""

import datetime as dt
import os
from mastery.operators import dims
from mastery.plans import mart as jobs
from mastery.plans import stored_mart
from mastery.plans.context import Tables
from oracle import compare, duck


def test_refresh_ships_the_lookback_instead_of_shuffling_the_fact(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    with jobs._of_known_size(t.answer_log.limit(100)) as source:
        held = t.fact_answer.join(source.select("answer_id"), "answer_id", "left_semi")
        assert "BroadcastHashJoin" in held._jdf.queryExecution().sparkPlan().toString()


def test_audit_matches_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = stored_mart.audit_mart(spark, root)
    answers = found.where("table_name = 'fact_answer'").select("row_id", "difference", "stored_date", "rebuilt_date")
    assert not compare(answers, duck(root), stored_mart.AUDIT_ANSWERS_SQL)
    assert found.where("(difference = 'changed') != (size(changed_columns) > 0)").isEmpty()
