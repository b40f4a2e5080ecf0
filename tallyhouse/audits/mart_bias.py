"""Audits that measure bias in the counts of new and returning customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc, weekofyear

from tallyhouse.functions.dates import to_day, is_in_calendar
from tallyhouse.models.accounts import account_groups
from tallyhouse.plans.facts import get_dated_facts, get_loaded_date_ids, to_facts


def class_errors(staging: DataFrame, f_sales: DataFrame) -> DataFrame:
    """Count the customers that the stored facts misclassify in each mart period.

    Staging lines for the loaded dates are the source of truth. Repeated loads create duplicate
    facts for a single line, and lines that arrived after the last load have no facts at all.
    """
    expected_facts = to_facts(staging).join(
        get_loaded_date_ids(f_sales), "date_id", "left_semi"
    )
    combined = f_sales.unionByName(expected_facts, allowMissingColumns=True)
    return (
        get_dated_facts(combined)
        .groupBy("customer_id", weekofyear("order_date").alias("period_id"))
        .agg(count("id").alias("facts"), count("uniq_id").alias("lines"))
        .groupBy("period_id")
        .agg(
            expr("count_if(facts = 1) AS new_customers"),
            expr("count_if(facts > 1) AS returning_customers"),
            expr("count_if(facts = 1 AND lines > 1) AS wrongly_new"),
            expr("count_if(facts > 1 AND lines = 1) AS wrongly_returning"),
            expr("count_if(facts = 0) AS without_facts"),
            expr("count_if(lines = 0) AS without_lines"),
        )
    )


def second_accounts(staging: DataFrame) -> DataFrame:
    """Count new accounts whose owner already had an account, by month of first order."""
    account_cohorts = (
        staging.filter(is_in_calendar("date_time"))
        .groupBy("customer_id")
        .agg(trunc(F.min(to_day("date_time")), "month").alias("month_start"))
    )
    person_cohorts = (
        account_cohorts.join(account_groups(staging), "customer_id")
        .groupBy("group_id")
        .agg(F.min("month_start").alias("month_start"))
    )
    return (
        account_cohorts.unionByName(person_cohorts, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            count("customer_id").alias("new_accounts"),
            count("group_id").alias("new_people"),
        )
        .withColumn("second_accounts", expr("new_accounts - new_people"))
        .withColumn("second_account_share", expr("second_accounts / new_accounts"))
    )
