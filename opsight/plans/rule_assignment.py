"""Rule assignment jobs: rules and accounts in, link and run actions out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import rules as U
from opsight.session import fresh_dir
from opsight.sources import files
from opsight.sources.tables import read_ad_accounts, read_engine_rules


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}" if "://" in root else os.path.join(root, name)


def scan_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rule with its attached account ids."""
    return U.scan_rules(read_engine_rules(spark, data_dir))


def rule_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attached account id; rules without any keep a NULL row."""
    return U.rule_attachments(scan_rules(spark, data_dir))


def distinct_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attachments per rule."""
    return U.distinct_attachments(rule_attachments(spark, data_dir))


def distinct_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (rule, platform, scope)."""
    return U.distinct_rules(read_engine_rules(spark, data_dir))


def rules_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rules ranked by platform descending, then rule id."""
    return U.rules_by_platform(distinct_rules(spark, data_dir))


def scan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (company, account, platform) of the account table."""
    return U.scan_accounts(read_ad_accounts(spark, data_dir))


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with text company ids and the legacy platform folded."""
    return U.normalize_accounts(scan_accounts(spark, data_dir))


def accounts_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of companies that own a rule."""
    return U.accounts_in_scope(normalize_accounts(spark, data_dir), distinct_rules(spark, data_dir))


def unassigned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts attached to no rule at all."""
    return U.unassigned_accounts(normalize_accounts(spark, data_dir), rule_attachments(spark, data_dir))


def accounts_on_ruled_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose platform has a rule in any company."""
    return U.accounts_on_ruled_platforms(normalize_accounts(spark, data_dir), distinct_rules(spark, data_dir))


def match_accounts_to_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unattached accounts paired with every rule of their company and platform."""
    return U.match_accounts_to_rules(normalize_accounts(spark, data_dir), rule_attachments(spark, data_dir),
                                     distinct_rules(spark, data_dir))


def assignment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One link action (url, payload) per planned (rule, account)."""
    return U.assignment_actions(match_accounts_to_rules(spark, data_dir))


def rule_run_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run action per rule that gains accounts."""
    return U.rule_run_actions(assignment_actions(spark, data_dir))


def planned_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link plan without writing it."""
    return U.rule_assignment_plan(match_accounts_to_rules(spark, data_dir))


def rule_assignment_plan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: write the link-action and run-action tables; return the link plan."""
    return _write_plan(match_accounts_to_rules(spark, data_dir), output_dir or fresh_dir(spark, "rule_assignment_plan"))


def assign_from_service_files(spark: SparkSession, rules_path: str, accounts_table: str, output_dir: str) -> DataFrame:
    """The same job on the rule service's JSON response and a table of accounts.

    ``accounts_table`` is the name under which the catalog knows the accounts. With the
    planned links added to the response, the job plans nothing more.
    """
    rules = files.read_rules_json(spark, rules_path)
    accounts = U.normalize_accounts(U.scan_accounts(spark.table(accounts_table)))
    return _write_plan(U.match_accounts_to_rules(accounts, U.rule_attachments(U.scan_rules(rules)), U.distinct_rules(rules)), output_dir)


def _write_plan(matches: DataFrame, root: str) -> DataFrame:
    """Write the link plan, link actions and run actions; return the plan."""
    plan = files.write_table(U.rule_assignment_plan(matches), _sub(root, "links"))
    actions = files.write_table(U.assignment_actions(plan), _sub(root, "link_actions"))
    files.write_table(U.rule_run_actions(actions), _sub(root, "run_actions"))
    return plan


def rule_attachment_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rules with their attachments after applying the plan.

    The written table has the rule table's columns (``exported_at`` NULL: not
    exported by the rule service) and can be the next run's rule table; returns
    each rule's account ids and how many the plan added.
    """
    merged = U.rule_attachment_upsert(distinct_rules(spark, data_dir), rule_attachments(spark, data_dir),
                                      planned_links(spark, data_dir))
    written = files.write_table(U.as_rule_table(merged), output_dir or fresh_dir(spark, "rule_attachment_upsert"))
    return written.select(*U.RULE, F.col("attachments.account_id").alias("account_ids"), "n_added")


def orphan_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules without any attached account."""
    return U.orphan_rules(distinct_rules(spark, data_dir), rule_attachments(spark, data_dir))


def cross_platform_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachments whose account is not of the rule's company and platform."""
    return U.cross_platform_attachments(rule_attachments(spark, data_dir), normalize_accounts(spark, data_dir))


def rule_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and platform with rules: accounts, attached and planned."""
    return U.rule_coverage_summary(distinct_rules(spark, data_dir), normalize_accounts(spark, data_dir),
                                   rule_attachments(spark, data_dir), planned_links(spark, data_dir))


def accounts_without_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and platform without a rule: unattached accounts the plan cannot place."""
    return U.accounts_without_rules(normalize_accounts(spark, data_dir), rule_attachments(spark, data_dir),
                                    distinct_rules(spark, data_dir))
