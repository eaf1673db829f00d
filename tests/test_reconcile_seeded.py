"""Seeded faults in small made-up ledgers land in the expected reconciliation category."""

import datetime as dt
import os
from decimal import Decimal

from coverlake.plans import reconcile
from coverlake.sources.tables import Tables

D = dt.date(2025, 3, 1)
T = dt.datetime(2025, 3, 2, 12, 0)
VERSION_SCHEMA = ("policy_ref long, policy_number string, billing_account_number string, effective_date date, "
                  "txn_number int, txn_date timestamp, txn_type string, txn_status string, policy_status string, "
                  "last_updated_on timestamp, effective_premium decimal(18,2), annual_premium decimal(18,2), "
                  "oos_group int, fees decimal(18,2), taxes decimal(18,2)")
TXN_SCHEMA = ("itf_id long, policy_num string, account_number string, effective_date date, endorsement int, "
              "endorsement_date date, status int, status_reason int, premium decimal(18,2), "
              "total_premium_on_term decimal(18,2), time_stamp timestamp, "
              + ", ".join(f"fee{i} decimal(18,2)" for i in range(1, 11)) + ", "
              + ", ".join(f"tax{i} decimal(18,2)" for i in range(1, 7)))


def version(ref, number, amount, account):
    return (ref, number, account, D, 1, T, "NEW", "Committed", "Policy In Force", T, Decimal(amount), Decimal("1000"),
            1, None, None)


def txn(itf, base, amount, account, day=D):
    return (itf, base, account, D, 1, day, 1, 1, Decimal(amount), Decimal("1000"), T) + (None,) * 16


def test_seeded_faults(spark, scratch):
    folder = os.path.join(scratch, "tables")
    versions = [version(1, "TXPA000000001", "100", "A1"), version(2, "TXPA000000002", "200", "A2"),
                version(3, "TXPA000000003", "300", "A3"), version(4, "TXPA000000004", "400", "A4"),
                version(5, "TXPA000000005-1", "500", "A5")]
    txns = [txn(10, "TXPA000000001", "100", "A1"),
            txn(20, "TXPA000000002", "200", "A2"), txn(21, "TXPA000000002", "200", "A2"),
            txn(22, "TXPA000000002", "200", "A2"),  # delivered three times
            txn(30, "TXPA000000003", "300", "A3"), txn(31, "TXPA000000003", "-50", "A3"),
            txn(32, "TXPA000000003", "50", "A3"), txn(33, "TXPA000000003", "0", "A3"),  # reversal pair and a zero row
            txn(50, "TXPA000000005", "500", "A5")]  # base number only: resolved to the renewal term
    spark.createDataFrame(versions, VERSION_SCHEMA).write.parquet(f"{folder}/policy_versions.parquet")
    spark.createDataFrame(txns, TXN_SCHEMA).write.parquet(f"{folder}/billing_txns.parquet")
    spark.createDataFrame([], "term_id long, policy_num string, number_io string, account_number string, "
                              "effective_date date").write.parquet(f"{folder}/billing_terms.parquet")
    spark.createDataFrame([("STATUS_TYPE", "1", "New Business", None, True)],
                          "code_type string, code string, description string, category string, is_valid boolean") \
        .write.parquet(f"{folder}/code_values.parquet")
    t = Tables(spark, folder)
    classes = sorted((r.source, r.policy_number, str(r.written_premium), r.occurrence, r.category)
                     for r in reconcile.classify(reconcile.leftovers(reconcile.both_ledgers(t, reconcile.DEFAULT_AS_OF))).collect())
    assert classes == [("Billing", "TXPA000000002", "200.00", 2, "True Mismatch"),
                       ("Billing", "TXPA000000002", "200.00", 3, "Duplicate"),
                       ("Billing", "TXPA000000003", "-50.00", 1, "Reversal"),
                       ("Billing", "TXPA000000003", "0.00", 1, "Zero Reversal"),
                       ("Billing", "TXPA000000003", "50.00", 1, "Reversal"),
                       ("Policy", "TXPA000000004", "400.00", 1, "True Mismatch")]
    published = sorted((r.PolicyNumber, r.occurrence, r.ReconciliationCategory) for r in reconcile.reconcile(t).collect())
    # Only material policies are published: the reversal pair on TXPA000000003 nets to no variance.
    assert published == [("TXPA000000002", 2, "True Mismatch"), ("TXPA000000002", 3, "Duplicate"),
                         ("TXPA000000004", 1, "True Mismatch")]
    summary = {r.variance_bucket: (r.policies, r.without_billing)
               for r in reconcile.summary(reconcile.variance_table(reconcile.both_ledgers(t, reconcile.DEFAULT_AS_OF))).collect()}
    assert summary == {"No Variance": (3, 0), "High": (2, 1)}
