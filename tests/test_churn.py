from quarry.plans import churn


def test_risk_groups_cover_all_held_out_accounts(spark, medium):
    rows = churn.churn_risk_deciles(spark, medium).orderBy("risk_group").collect()
    audit = {r.split: r for r in churn.churn_split_audit(spark, medium).collect()}["test"]
    size = audit.rows
    assert [r.accounts for r in rows] == [g * size // 10 - (g - 1) * size // 10 for g in range(1, 11)]
    assert sum(r.churned for r in rows) == audit.churned
    captured = [r.captured for r in rows]
    assert captured == sorted(captured) and captured[-1] == 1 and rows[0].lift > 1.5
