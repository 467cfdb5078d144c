import json

from creditmesh.operators import vendor

# The fraud and bureau replies below are made up for the tests.


def cond(type_, **fields):
    return {"type": type_, **fields}


RULES = [
    {"rule_id": "1", "conditions": [cond("frequency_one_dim", result="3", dim_type="id"),
                                    cond("frequency_one_dim", result="4", dim_type="id")]},
    {"rule_id": "2", "conditions": [cond("frequency_count", result="5", dim_type="id", sub_dim_type=None)]},
    {"rule_id": "3", "conditions": [cond("black_list", dim_type="mobile",
                                         hits=[{"fraud_type_display_name": "x"}, {"fraud_type_display_name": "x"},
                                               {"fraud_type_display_name": "y"}]),
                                    cond("black_list", dim_type="mobile", hits=None)]},
    {"rule_id": "4", "conditions": [cond("fp_exception", code_display_name="c"), cond("fp_exception", code_display_name="c")]},
    {"rule_id": "5", "conditions": [cond("geo_ip_distance", result="1200", unit="m", dim_type="ip"),
                                    cond("geo_ip_distance", result="", unit="km", dim_type="gps")]},
    {"rule_id": "6", "conditions": [cond("keyword", data=["a", "b", "a"])]},
    {"rule_id": "7", "conditions": [cond("device_status_abnormal", abnormal_tags=["t1", "t2"]),
                                    cond("device_status_abnormal", abnormal_tags=None)]},
    {"rule_id": "8", "conditions": [cond("regex", dim_type="name")]},
    {"rule_id": "9", "conditions": [cond("association_partner", result="2",
                                         hits=[{"industry_display_name": "bank", "count": "3"}],
                                         hits_for_dim=[{"dim_type": "id", "industry_display_name": "p2p", "count": "1"}],
                                         results_for_dim=[{"dim_type": "id", "count": "4"}])]},
    {"rule_id": "10", "conditions": [cond("discredit_count", result="2", calc_dim_type="id", calc_type="cnt",
                                          hits=[{"overdue_amount": "500"}, {"overdue_amount": "500"},
                                                {"overdue_amount": ""}])]},
    {"rule_id": "11", "conditions": [cond("suspected_team", dim_type="id", total_cnt="9", group_id=None)]},
    {"rule_id": "12", "conditions": [cond("unknown_type", result="1")]},
    {"rule_id": "13", "conditions": []},
    {"rule_id": "14", "conditions": [cond("match_address"), cond("frequency_one_dim", result="8", dim_type="z")]},
    {"rule_id": "15", "conditions": [cond("cross_partner", result="6", event_type="loan",
                                          results_for_dim=[{"original_dim_type": "id", "match_dim_type": "m",
                                                            "count": "2"}])]},
]


def fraud_body(raw) -> str:
    return json.dumps({"seqId": "S1", "rawData": raw if isinstance(raw, str) else json.dumps(raw)})


def reports_df(spark):
    rows = [
        (1, "fraud", fraud_body({"reason_code": "200", "rules": RULES})),
        (2, "fraud", fraud_body({"reason_code": "400", "rules": RULES})),  # not usable
        (3, "fraud", '{"seqId": "S3", "rawData": "{\\"reason_code\\": \\"200\\", \\"rules\\": [{"'),  # truncated
        (4, "fraud", fraud_body('{"reason_code": "200", "rules": [')),  # rawData truncated
        (5, "fraud", fraud_body({"reason_code": 200, "rules": [{"rule_id": "900102", "conditions": []}]})),
        (6, "bureau", json.dumps({"reason_code": "200", "data": {"history_search": {
            "search_cnt_recent_30_days": "7", "org_cnt": 3}}})),
        (7, "bureau", json.dumps({"reason_code": "200", "data": {"history_search": {"org_cnt": "x"}}})),
        (8, "bureau", json.dumps({"data": {"history_search": {"org_cnt": 1}}})),
        (9, "bureau", "{broken"),
    ]
    return spark.createDataFrame(
        [(rid, v, "pt", "qc", 1, f"R{rid}", None, body) for rid, v, body in rows],
        "report_id bigint, vendor string, source string, channel string, user_id bigint, risk_id string,"
        " received_ts timestamp_ntz, body string",
    )


def test_multi_application_flag(spark):
    got = {r.report_id: r.flag for r in vendor.multi_application_flag(reports_df(spark)).collect()}
    assert got == {1: 0, 2: -1, 3: -1, 4: -1, 5: 1}


def test_bureau_counts(spark):
    got = {r.report_id: (r.searches_30d, r.orgs) for r in vendor.bureau_search_counts(reports_df(spark)).collect()}
    assert got == {6: (7, 3), 7: (-1, -1), 8: (-1, -1), 9: (-1, -1)}


def test_checkpoint_columns(spark):
    # made-up carrier checks of three reports
    rows = [
        (1, [("night_activity", "some", "12 calls", 10), ("night_activity", "often", "40 calls", 30),
             ("phone_silence", None, None, 3), ("unknown", "x", "y", 1)]),
        (2, [("court_calls", "NULL", " ", None), None]),
        (3, None),
    ]
    entry = "struct<name: string, result: string, evidence: string, score: int>"
    out = vendor.checkpoint_columns(spark.createDataFrame(rows, f"report_id bigint, checks array<{entry}>"))
    assert len(out.columns) == 1 + 3 * len(vendor.CARRIER_CHECKS) + len(vendor.SCORE_ONLY_CHECKS)
    got = {r.report_id: {k: v for k, v in r.asDict().items() if v is not None} for r in out.collect()}
    assert got == {
        1: {"report_id": 1, "night_activity_result": "often", "night_activity_evidence": "40 calls",
            "night_activity_score": 30, "phone_silence_score": 3},
        2: {"report_id": 2},
        3: {"report_id": 3},
    }
