"""Rule assignment: reconcile accounts against assignment rules.

A rule (id, platform, company scope) lists attached accounts. Accounts of a
company that has a rule for their platform, and that are attached to no rule
at all, are planned as link actions; every rule gaining accounts is planned to
re-run. Actions are rows of output tables, never remote calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators.ordering import with_rank

# Legacy platform names folded into the current one.
PLATFORM_ALIASES = {"facebook_old": "facebook"}

RULE = ["rule_id", "platform", "scope"]
ACCOUNT = ["company_id", "account_id", "data_source"]


def scan_rules(rules: DataFrame) -> DataFrame:
    """One row per rule with its attached account ids in stored order."""
    ids = F.transform(F.col("attachments"), lambda a: a["account_id"])
    return rules.dropDuplicates(["rule_id"]).select(*RULE, ids.alias("account_ids"))


def rule_attachments(scanned: DataFrame) -> DataFrame:
    """One row per attached account id; a rule without any keeps one NULL row."""
    return scanned.select(*RULE, F.explode_outer("account_ids").alias("account_id"))


def distinct_attachments(attachments: DataFrame) -> DataFrame:
    """Distinct (rule, platform, scope, account) rows."""
    return attachments.distinct()


def distinct_rules(rules: DataFrame) -> DataFrame:
    """Distinct (rule, platform, scope); rules without attachments included."""
    return rules.select(*RULE).distinct()


def rules_by_platform(distinct: DataFrame) -> DataFrame:
    """Rank rules by platform descending, then rule_id ascending."""
    return with_rank(distinct, [F.col("platform").desc(), F.col("rule_id").asc()], "rank")


def scan_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct (company, account, platform); the account name is dropped."""
    return accounts.select("company_id", "account_id", "platform").distinct()


def fold_platform(platform):
    """The platform with legacy names folded into current ones."""
    out = platform
    for old, new in PLATFORM_ALIASES.items():
        out = F.when(platform == F.lit(old), F.lit(new)).otherwise(out)
    return out


def normalize_accounts(scanned: DataFrame) -> DataFrame:
    """Company id as decimal text, legacy platform folded; one row per account triple."""
    return scanned.select(F.col("company_id").cast("string").alias("company_id"), "account_id",
                          fold_platform(F.col("platform")).alias("data_source")).distinct()


def accounts_in_scope(accounts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Accounts of companies owning at least one rule (semi-join on the scope)."""
    scopes = distinct.select(F.col("scope").alias("company_id")).distinct()
    return accounts.join(scopes, "company_id", "left_semi")


def attached_ids(attachments: DataFrame) -> DataFrame:
    """Distinct non-NULL account ids attached to any rule."""
    return attachments.where(F.col("account_id").isNotNull()).select("account_id").distinct()


def unassigned_accounts(accounts: DataFrame, attachments: DataFrame) -> DataFrame:
    """Accounts with an id attached to no rule at all (NULL ids dropped)."""
    return accounts.where(F.col("account_id").isNotNull()) \
        .join(attached_ids(attachments), "account_id", "left_anti") \
        .select(*ACCOUNT)


def accounts_on_ruled_platforms(accounts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Accounts whose platform has a rule in any company (semi-join)."""
    platforms = distinct.select(F.col("platform").alias("data_source")).distinct()
    return accounts.join(platforms, "data_source", "left_semi").select(*ACCOUNT)


def match_accounts_to_rules(accounts: DataFrame, attachments: DataFrame,
                            distinct: DataFrame) -> DataFrame:
    """Unattached accounts paired with every rule of their company and platform.

    The inner join on (platform, scope) already implies the platform and scope
    membership tests, so they are not run separately.
    """
    free = unassigned_accounts(accounts, attachments)
    rules = distinct.select("rule_id", F.col("platform").alias("data_source"),
                            F.col("scope").alias("company_id"))
    return free.join(rules, ["data_source", "company_id"]) \
        .select("rule_id", "account_id", "data_source", "company_id").distinct()


def link_url(rule_id):
    """Relative address of a rule's link action."""
    return F.concat(F.lit("/api/"), rule_id, F.lit("/links"))


def run_url(rule_id):
    """Relative address of a rule's run action."""
    return F.concat(F.lit("/api/"), rule_id, F.lit("/run"))


def assignment_actions(matches: DataFrame) -> DataFrame:
    """One link action per (rule, account): url and JSON payload."""
    payload = F.to_json(F.struct(F.col("account_id"), F.lit("A").alias("state")))
    return matches.select("rule_id", "account_id").distinct() \
        .select("rule_id", "account_id", link_url(F.col("rule_id")).alias("url"),
                payload.alias("payload"))


def rule_run_actions(actions: DataFrame) -> DataFrame:
    """One run action per rule that gains accounts."""
    return actions.groupBy("rule_id").agg(F.count_distinct("account_id").alias("n_accounts")) \
        .select("rule_id", run_url(F.col("rule_id")).alias("url"), "n_accounts")


def rule_assignment_plan(matches: DataFrame) -> DataFrame:
    """Planned links: (rule, account) with the account's folded platform."""
    return matches.select("rule_id", "account_id", "data_source").distinct() \
        .select("rule_id", "account_id", "data_source", link_url(F.col("rule_id")).alias("url"))


def rule_attachment_upsert(distinct: DataFrame, attachments: DataFrame,
                           plan: DataFrame) -> DataFrame:
    """Each rule's attached ids after applying the plan, with the count added."""
    existing = attachments.where(F.col("account_id").isNotNull()).select("rule_id", "account_id")
    planned = plan.select("rule_id", "account_id")
    merged = existing.unionByName(planned).distinct() \
        .groupBy("rule_id").agg(F.array_sort(F.collect_list("account_id")).alias("account_ids"))
    added = planned.distinct().groupBy("rule_id").agg(F.count(F.lit(1)).alias("n_added"))
    return distinct.join(merged, "rule_id", "left").join(added, "rule_id", "left") \
        .select(*RULE, F.coalesce("account_ids", F.array().cast("array<string>")).alias("account_ids"),
                F.coalesce("n_added", F.lit(0)).cast("long").alias("n_added"))


def as_rule_table(merged: DataFrame) -> DataFrame:
    """Merged rules in the columns of the rule table, with ``n_added`` beside them."""
    return merged.select(*RULE, F.transform("account_ids", lambda a: F.struct(a.alias("account_id"))).alias("attachments"),
                         F.lit(None).cast("timestamp").alias("exported_at"), "n_added")


def orphan_rules(distinct: DataFrame, attachments: DataFrame) -> DataFrame:
    """Rules with no non-NULL attached account (anti-join)."""
    owners = attachments.where(F.col("account_id").isNotNull()).select("rule_id").distinct()
    return distinct.join(owners, "rule_id", "left_anti")


def cross_platform_attachments(attachments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attachments whose account is not of the rule's company and platform, with a reason."""
    pairs = attachments.where(F.col("account_id").isNotNull()).select(*RULE, "account_id").distinct()
    acc = accounts.where(F.col("account_id").isNotNull()).select("account_id", "company_id", "data_source")
    joined = pairs.join(acc, "account_id", "left")
    per_pair = joined.groupBy("rule_id", "account_id").agg(
        F.count("company_id").alias("_n_rows"),
        F.count_if(F.col("company_id") == F.col("scope")).alias("_n_company"),
        F.count_if((F.col("company_id") == F.col("scope"))
                   & (F.col("data_source") == F.col("platform"))).alias("_n_exact"),
    )
    reason = (F.when(F.col("_n_rows") == 0, F.lit("unknown_account"))
              .when(F.col("_n_company") == 0, F.lit("other_company"))
              .otherwise(F.lit("other_platform")))
    return per_pair.where(F.col("_n_exact") == 0).select("rule_id", "account_id", reason.alias("reason"))


def rule_coverage_summary(distinct: DataFrame, accounts: DataFrame, attachments: DataFrame,
                          plan: DataFrame) -> DataFrame:
    """Per (scope, platform) with rules: rules, accounts, attached and planned accounts."""
    groups = distinct.groupBy("scope", "platform").agg(F.count_distinct("rule_id").alias("n_rules"))
    acc = accounts.where(F.col("account_id").isNotNull()) \
        .select(F.col("company_id").alias("scope"), F.col("data_source").alias("platform"),
                "account_id").distinct()
    attached = attached_ids(attachments).withColumn("_attached", F.lit(True))
    planned = plan.select("account_id").distinct().withColumn("_planned", F.lit(True))
    flagged = acc.join(attached, "account_id", "left").join(planned, "account_id", "left")
    counts = flagged.groupBy("scope", "platform").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(F.coalesce("_attached", F.lit(False))).alias("n_attached"),
        F.count_if(F.coalesce("_planned", F.lit(False))).alias("n_planned"),
    )
    return groups.join(counts, ["scope", "platform"], "left").select(
        "scope", "platform", "n_rules",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_accounts", "n_attached", "n_planned")])


def accounts_without_rules(accounts: DataFrame, attachments: DataFrame, distinct: DataFrame) -> DataFrame:
    """Per company and platform without any rule: accounts no rule holds or can receive.

    These are the unattached accounts the plan skips; a rule for the group
    would let the next plan attach them.
    """
    free = unassigned_accounts(accounts, attachments)
    groups = distinct.select(F.col("scope").alias("company_id"), F.col("platform").alias("data_source")).distinct()
    left_out = free.join(groups, ["company_id", "data_source"], "left_anti")
    return left_out.groupBy("company_id", "data_source").agg(
        F.count_distinct("account_id").alias("n_accounts"))
