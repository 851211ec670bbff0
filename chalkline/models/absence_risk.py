"""Predict chronic absence risk from school, grade and demographics to support early outreach.

A logistic regression on grade and demographics gives the statewide risk. A per-school log-odds
offset captures each school's deviation from it, with shrinkage for small schools. Students are
assigned to folds, and all predictions are out-of-fold.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import array_literal, double
from chalkline.models.fitting import fit_logistic, create_literal_df, sigmoid_expr
from chalkline.operators.frames import aggregate, project
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import resolve_output_dir, settle
from chalkline.storage.tables import StoredTable
from chalkline.students import attendance
from chalkline.students.demographics import STATUS_COLUMNS
from chalkline.vocabulary import ENROLMENT_GRADES, RACE_CODES, SCHOOL_KEY

log = logging.getLogger(__name__)

NUM_FOLDS = 5
# Number of pseudo-observations used to shrink a school's observed rate toward its expected risk.
PRIOR_SAMPLE_SIZE = 25

PROFILE_COLUMNS = ("grade", "race", *STATUS_COLUMNS)
PREDICTORS = {
    **{f"grade_{grade}": f"int(grade <=> '{grade}')" for grade in ENROLMENT_GRADES},
    **{
        f"race_{race}": f"int(race <=> '{race}')"
        for race in (*RACE_CODES.values(), "other")
    },
    **{f"status_{flag.removeprefix('is_')}": f"int({flag})" for flag in STATUS_COLUMNS},
}

# Assign all of a student's rows to the same fold to prevent label leakage.
_FOLD_EXPR = f"int(pmod(xxhash64(student_key), {NUM_FOLDS}))"
_COUNT_AGGS = {"trials": "sum(trials)", "events": "sum(events)"}


class AbsenceRiskModel:
    """Per-fold absence risk models, persisted in `model_dir`."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._spark = spark
        self.coefficients = StoredTable(
            spark,
            f"{model_dir}/coefficients",
            "fold int, term string, coefficient double",
        )
        self.school_shifts = StoredTable(
            spark,
            f"{model_dir}/school_shifts",
            "fold int, system bigint, school bigint, shift double",
        )
        self.evaluation = StoredTable(
            spark,
            f"{model_dir}/evaluation",
            """n_rows bigint, chronic_share double, mean_risk double, held_out_error double,
            baseline_error double""",
        )

    def fit(self, students: DataFrame) -> None:
        """Fit and save the models from school and student keys, `PROFILE_COLUMNS` and `chronic`."""
        school_counts = settle(
            aggregate(
                project(students, "*", own_fold=_FOLD_EXPR),
                [*SCHOOL_KEY, *PROFILE_COLUMNS, "own_fold"],
                trials="count(*)",
                events="count_if(chronic)",
            )
        )
        with_folds = project(
            school_counts, "*", fold=f"explode({array_literal(range(NUM_FOLDS))})"
        )
        training = with_folds.filter("fold <> own_fold")

        # Safe to collect: 13 grades, 8 race values and 3 flags give at most 832 cells per fold.
        profile_counts = aggregate(training, ["fold", *PROFILE_COLUMNS], **_COUNT_AGGS)
        cells = project(profile_counts, "fold", *_COUNT_AGGS, **PREDICTORS).collect()
        fold_models = {
            fold: fit_logistic(
                (cell for cell in cells if cell.fold == fold), list(PREDICTORS)
            )
            for fold in range(NUM_FOLDS)
        }
        rows = [
            (fold, *coefficient)
            for fold, model in fold_models.items()
            for coefficient in model.items()
        ]
        self.school_shifts.replace(_compute_school_offsets(training, fold_models))
        self.coefficients.replace(
            create_literal_df(self._spark, self.coefficients.schema, rows)
        )

    def score(self, students: DataFrame) -> DataFrame:
        """Add `risk` to rows with school and student keys and `PROFILE_COLUMNS`.

        Schools not seen in training get a zero offset.
        """
        fold_models: dict[int, dict[str, float]] = {}
        for fold, term, coefficient in sorted(self.coefficients.read().collect()):
            fold_models.setdefault(fold, {})[term] = coefficient
        if not fold_models:
            raise RuntimeError("the model has not been fitted")
        with_offsets = project(students, "*", fold=_FOLD_EXPR).join(
            self.school_shifts.read(), ["fold", *SCHOOL_KEY], "left"
        )
        risk_expr = sigmoid_expr(
            f"{_statewide_log_odds_expr(fold_models)} + coalesce(shift, 0)"
        )
        return project(with_offsets, *students.columns, risk=risk_expr)

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Save the mean squared error of the predictions and of a constant-risk baseline."""
        metrics = aggregate(
            project(predictions, "risk", label="double(chronic)"),
            [],
            n_rows="count(*)",
            chronic_share="avg(label)",
            mean_risk="avg(risk)",
            held_out_error="avg(pow(risk - label, 2))",
            baseline_error="var_pop(label)",
        )
        return self.evaluation.replace(metrics)


def _statewide_log_odds_expr(fold_models: dict[int, dict[str, float]]) -> str:
    """Return SQL for a row's statewide log odds, using the coefficients for its `fold`."""
    products = (
        f"array({', '.join(double(fold_models[fold][term]) for fold in range(NUM_FOLDS))})[fold] * {expr}"
        for term, expr in PREDICTORS.items()
    )
    return f"({' + '.join(products)})"


def _compute_school_offsets(
    training: DataFrame, fold_models: dict[int, dict[str, float]]
) -> DataFrame:
    # Sum risks as fixed-point integers (millionths) so the result is independent of row order.
    scaled_risk = (
        f"bigint(1 + 999998 * {sigmoid_expr(_statewide_log_odds_expr(fold_models))})"
    )
    school_stats = aggregate(
        training,
        ["fold", *SCHOOL_KEY],
        **_COUNT_AGGS,
        expected=f"sum(trials * {scaled_risk}) / 1e6D / sum(trials)",
    )
    return project(
        school_stats,
        "*",
        damped=f"(events + {PRIOR_SAMPLE_SIZE} * expected) / (trials + {PRIOR_SAMPLE_SIZE})",
        shift="ln(damped / (1 - damped)) - ln(expected / (1 - expected))",
    )


def chronic_absence_risk_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Fit, save and evaluate the model; return the out-of-fold risk of every half-year student."""
    key_columns = (*SCHOOL_KEY, "student_key")
    enrolled = attendance.read_students(Sources(spark, source_dir), rules.attendance)
    students = settle(
        project(enrolled.filter("half_year"), *key_columns, *PROFILE_COLUMNS, "chronic")
    )
    model_dir = f"{resolve_output_dir(spark, output_dir)}/chronic_absence_risk_model"
    model = AbsenceRiskModel(spark, model_dir)
    model.fit(students)
    predictions = model.score(students)
    log.info("absence risk model: %s", model.evaluate(predictions).first().asDict())
    return project(predictions, *key_columns, "grade", "race", "chronic", "risk")
