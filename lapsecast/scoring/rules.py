"""Threshold rules used to explain risk scores, and the messages shown to admins."""

from typing import Literal, NamedTuple


class RiskRule(NamedTuple):
    """A threshold rule on a single feature.

    The rule is violated when the value is strictly on the `unhealthy` side of `threshold`. `message` is a template
    with a `{}` placeholder for the value, formatted according to `style`. Rules without `advice` fall back to the
    generic recommendation.
    """

    feature: str
    unhealthy: Literal["above", "below"]
    threshold: float
    style: Literal["whole", "percent", "decimal"] | None
    message: str
    advice: str | None = None


# Rules are listed in feature order, which also breaks ties between factors of equal severity.
RULES = (
    RiskRule(
        "days_since_last_activity",
        "above",
        3,
        "whole",
        "Days since the last study day: {}",
        "Write to them personally and show what has been added since they left.",
    ),
    RiskRule(
        "active_days_last_7",
        "below",
        3,
        "whole",
        "Studied on {} of the past seven days",
        "Invite them to a five-minute challenge on each day of this week.",
    ),
    RiskRule(
        "active_days_last_14",
        "below",
        5,
        "whole",
        "Studied on {} of the past fourteen days",
    ),
    RiskRule(
        "current_streak",
        "below",
        3,
        "whole",
        "Study days in a row up to yesterday: {}",
        "Set them a streak target that they can reach this week.",
    ),
    RiskRule(
        "avg_gap_between_sessions",
        "above",
        3,
        "decimal",
        "Study days usually lie {} days apart",
        "Agree on a fixed study time and switch on reminders for it.",
    ),
    RiskRule(
        "activity_trend",
        "below",
        0.3,
        "percent",
        "The past week accounts for {} of the month's study days",
        "Ask what has slowed them down lately and help to clear it.",
    ),
    RiskRule(
        "total_quizzes",
        "below",
        5,
        "whole",
        "Quizzes finished so far: {}",
        "Show them the kinds of quiz that they haven't tried yet.",
    ),
    RiskRule(
        "avg_quiz_score_pct",
        "below",
        0.6,
        "percent",
        "Gets {} of quiz questions right",
        "Move them to gentler material and plan some revision.",
    ),
    RiskRule(
        "words_mastered",
        "below",
        10,
        "whole",
        "Words known by heart: {}",
        "Give them a small deck of the most common words to drill.",
    ),
    RiskRule(
        "mastery_rate",
        "below",
        0.3,
        "percent",
        "Knows {} of the practised words by heart",
    ),
    RiskRule(
        "total_writing_submissions",
        "below",
        2,
        "whole",
        "Graded texts so far: {}",
    ),
    RiskRule(
        "is_trial_expired",
        "above",
        0,
        None,
        "The free trial ran out and no plan followed",
        "Grant some extra trial days so that they can look again.",
    ),
    RiskRule(
        "has_subscription",
        "below",
        1,
        None,
        "Has no running plan",
        "Make them an introductory offer on a plan.",
    ),
)

# Default recommendations for low-risk students, at-risk students with no risk factors, and rules without `advice`.
GENERAL_ADVICE = {
    "engaged": "No action is needed; they are learning steadily.",
    "monitor": "No limit is broken yet, so look at them again in a few days.",
    "generic": "Go through their recent work with them and agree on a next step.",
}

URGENT_PREFIX = "Act today: "
