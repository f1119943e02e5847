"""Claims to withdraw, by hand-worked visits."""

from careledger.operators.pricing import claims_per_visit, funder_claim_audit


def test_faults_of_claimed_visits(spark):
    visits = spark.createDataFrame([
        (1, "completed", "dva", 1.0), (2, " Completed ", "vhc", 2.0), (3, "cancelled", "dva", 1.0), (4, "completed", None, None),
        (5, "completed", "chsp", 1.0), (6, "completed", "dva", 1.0)],
        "visit_id long, visit_status string, scheme string, actual_hours double")
    dva = spark.createDataFrame([(1, 10.0), (2, 5.0), (2, -7.5), (3, None), (99, 1.0), (None, 1.0)], "visit_id long, amount double")
    vhc = spark.createDataFrame([(1, 2, "no such service", 4.5)],
                                "claim_id long, visit_id long, service_type string, copayment_amount double")
    chsp = spark.createDataFrame([("4_visit_fee", None, None, None, 3.0), ("4", None, None, 30.0, None), ("5", None, None, 0.0, 1.0)],
                                 "session_id string, outlet_id string, service_type_id string, time_minutes double, "
                                 "client_contribution double")
    got = funder_claim_audit(visits, claims_per_visit(dva, vhc, chsp)).collect()
    faults = {(r.visit_id, r.funder): (r.claims, r.not_completed, r.other_scheme, r.several_funders) for r in got}
    assert faults == {(2, "dva"): (2, False, True, True), (2, "vhc"): (1, False, False, True),
                      (3, "dva"): (1, True, False, False), (4, "chsp"): (2, False, True, False)}
    claimed = {(r.visit_id, r.funder): r.claimed for r in got}
    assert claimed[2, "dva"] == -2.5 and claimed[3, "dva"] == 0 and claimed[4, "chsp"] >= 3
