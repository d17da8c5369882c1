"""Account age, trial status and subscription status features.

Subscription history is not available, so the current state is used at every cutoff.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lapsecast.functions.numbers import flag
from lapsecast.functions.times import elapsed_days

SUBSCRIBED_STATUSES = ("active", "trialing")

# Sentinel value of `days_until_sub_expires` for students with no subscription end date.
NO_EXPIRY = -1


def with_account_features(df: DataFrame) -> DataFrame:
    """Add the five account features to a student DataFrame that has a `cutoff` column."""
    cutoff = col("cutoff")
    is_subscribed = flag(col("subscription_status").isin(*SUBSCRIBED_STATUSES))
    return df.withColumns(
        {
            "account_age_days": elapsed_days(col("account_created"), cutoff),
            "is_trial_expired": flag(
                (col("trial_ends_at") < cutoff) & (is_subscribed == 0)
            ),
            "has_subscription": is_subscribed,
            "is_subscription_cancelling": flag(col("cancel_at_period_end")),
            "days_until_sub_expires": coalesce(
                elapsed_days(cutoff, col("subscription_expires")), lit(NO_EXPIRY)
            ),
        }
    )
