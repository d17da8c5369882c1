"""Feature definitions for the four practice types: quizzes, vocabulary, writing and listening.

Each group declares the measures to aggregate from its dataset and derives its features from them in SQL, with
`{...}` placeholders for the content totals. Rows are not deduplicated. Null features are filled with 0.
"""

from collections.abc import Mapping
from typing import NamedTuple

from lapsecast.operators.point_in_time import AggregationSpec, SeriesSpec

# Fraction of correct answers: 0 unless the total is positive, otherwise null if the score is null. Not capped at 1.
QUIZ_FRACTION = "IF(total_questions > 0, score / total_questions, 0)"


class PracticeGroup(NamedTuple):
    """A feature group's source dataset, its measures, and the SQL expressions that derive features from them."""

    dataset: str
    measures: AggregationSpec
    features: Mapping[str, str]


PRACTICE_GROUPS = {
    "quiz": PracticeGroup(
        "quizzes",
        AggregationSpec(
            key="user_id",
            time="completed_at",
            sums={"scored": "int(score IS NOT NULL)"},
            recent={"in_last_week": 7, "in_last_two_weeks": 14},
            distinct={"modes": "mode", "sections": "section_id"},
            series=SeriesSpec(QUIZ_FRACTION, tie_break="attempt_id"),
        ),
        {
            "total_quizzes": "scored",
            "avg_quiz_score_pct": "series_mean",
            "quiz_score_trend": "series_slope",
            "distinct_quiz_modes": "modes",
            "distinct_sections_quizzed": "sections",
            "quizzes_last_7_days": "in_last_week",
            "quizzes_last_14_days": "in_last_two_weeks",
        },
    ),
    # Word rows store only the current state, so a word seen again after the cutoff is excluded at that cutoff.
    "vocabulary": PracticeGroup(
        "words",
        AggregationSpec(
            key="user_id",
            time="last_seen",
            sums={
                "attempted": "int(vocabulary_id IS NOT NULL)",
                "mastered": "int(status <=> 'mastered')",
                "learning": "int(status <=> 'learning')",
                "answers": "attempts",
                "right_answers": "correct_attempts",
            },
        ),
        {
            "words_attempted": "attempted",
            "words_mastered": "mastered",
            "words_learning": "learning",
            "mastery_rate": "IF(attempted > 0, mastered / attempted, 0)",
            "avg_accuracy": "IF(answers > 0, right_answers / answers, 0)",
            "vocab_coverage": "attempted / greatest({total_vocabulary}, 1)",
        },
    ),
    "writing": PracticeGroup(
        "writing",
        AggregationSpec(
            key="user_id",
            time="submitted_at",
            series=SeriesSpec("score", tie_break="submission_id"),
        ),
        {
            "total_writing_submissions": "series_count",
            "avg_writing_score": "series_mean",
            "writing_score_trend": "series_slope",
        },
    ),
    "audio": PracticeGroup(
        "audio",
        AggregationSpec(
            key="user_id", time="listened_at", distinct={"recordings": "audio_id"}
        ),
        {
            "audio_listened_count": "recordings",
            "audio_completion_rate": "recordings / greatest({total_audio}, 1)",
        },
    ),
}
