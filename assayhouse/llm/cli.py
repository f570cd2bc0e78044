"""Run corpus steps, in the order given, from one Parquet folder into a new one."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm import (
    decontamination,
    language,
    mixing,
    pii,
    quality,
    simhash,
    toxicity,
)
from assayhouse.llm.queries import DECISION_THRESHOLD
from assayhouse.llm.repetition import check_repetition
from assayhouse.llm.substrings import remove_repeats
from assayhouse.llm.tables import temp_column_name
from assayhouse.session import build_session
from assayhouse.sources import files
from assayhouse.sources.scratch import materialize_steps

log = logging.getLogger(__name__)

Operator = Callable[[DataFrame], DataFrame]
Apply = Callable[[DataFrame, Namespace], DataFrame]


@dataclass(frozen=True)
class Step:
    """A pipeline step. ``needs`` names the CLI option it requires, if any."""

    apply: Apply
    needs: str | None = None


def _language(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop texts that resemble no language that the column lang names."""
    return language.keep_known_languages(docs, language.fit_profiles(docs))


def _repetition(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop texts that are very short or repeat themselves."""
    return _filter_docs(docs, check_repetition, F.col("kept"))


def _quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop texts that a classifier, fitted on the input's labels, finds poor."""
    model = quality.fit_quality_model(*_load_training_data(docs, options, "quality"))
    is_high_quality = F.col("score") >= DECISION_THRESHOLD
    return _filter_docs(
        docs, lambda df: quality.score_quality(df, model), is_high_quality
    )


def _toxicity(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop toxic texts, by the English lexicon and what the input's labels, if any, add to it."""
    lexicon = toxicity.ENGLISH
    if options.labels:
        lexicon = toxicity.learn_lexicon(*_load_training_data(docs, options, "toxic"))
    is_non_toxic = F.col("score") < DECISION_THRESHOLD
    return _filter_docs(
        docs, lambda df: toxicity.score_toxicity(df, lexicon), is_non_toxic
    )


def _near_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def _passages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Cut out the passages that occurred earlier in the corpus. A null text stays null."""
    row_col = temp_column_name()
    deduplicated = remove_repeats(
        docs.select(F.struct("*").alias(row_col), "doc_id", "text")
    )
    kept_text = F.when(F.isnotnull("text"), F.col("kept_text"))
    return deduplicated.select(
        F.col(row_col).withField("text", kept_text).alias(row_col)
    ).select(f"{row_col}.*")


def _decontaminate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop texts that hold a passage of the benchmark."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    return decontamination.drop_contaminated(docs, benchmark)


def _pseudonymize(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace personal data with pseudonyms of the same format."""
    return pii.pseudonymize(docs, options.secret_file.read_text().strip())


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Repeat or leave out documents until the sources share the words by weight."""
    weight_fn = mixing.named_weights(dict(options.weight), others=1.0)
    return mixing.mix_sources(docs, mixing.MixConfig(weight_fn))


STEPS = {
    "language": Step(_language),
    "repetition": Step(_repetition),
    "quality": Step(_quality, needs="labels"),
    "toxicity": Step(_toxicity),
    "near-duplicates": Step(_near_duplicates),
    "passages": Step(_passages),
    "decontaminate": Step(_decontaminate, needs="benchmark"),
    "pseudonymize": Step(_pseudonymize, needs="secret-file"),
    "mix": Step(_mix, needs="weight"),
}


def build_parser() -> ArgumentParser:
    steps_help = "\n".join(
        f"  {name:<17}{step.apply.__doc__}" for name, step in STEPS.items()
    )
    parser = ArgumentParser(
        prog="python -m assayhouse.llm",
        description=__doc__,
        epilog=f"steps:\n{steps_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("input", help="documents with doc_id and text")
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "steps", nargs="+", choices=STEPS, metavar="STEP", help="see below"
    )
    parser.add_argument(
        "--labels", help="Parquet with doc_id, and quality or toxic as 0 or 1"
    )
    parser.add_argument("--benchmark", help="Parquet with item_id and text")
    parser.add_argument(
        "--secret-file", type=_secret_file, help="local file that holds the secret"
    )
    parser.add_argument(
        "--weight",
        action="append",
        type=_parse_source_weight,
        metavar="SOURCE=WEIGHT",
        help="others weigh 1",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the options up front, then run the requested steps."""
    parser = build_parser()
    options = parser.parse_args(argv)
    for name in options.steps:
        if (required := STEPS[name].needs) and not getattr(
            options, required.replace("-", "_")
        ):
            parser.error(f"{name} needs --{required}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session("assayhouse corpus")
    for path in filter(None, (options.input, options.labels, options.benchmark)):
        if not files.exists(spark, path):
            parser.error(f"{path} does not exist")
    if files.exists(spark, options.output):
        parser.error(f"{options.output} exists already")

    steps = [partial(STEPS[name].apply, options=options) for name in options.steps]
    results = materialize_steps(
        spark.read.parquet(options.input), steps, options.output
    )
    for name, docs in zip(options.steps, results):
        log.info("%d documents after %s", docs.count(), name)


def _filter_docs(docs: DataFrame, scorer: Operator, condition: Column) -> DataFrame:
    """Apply ``scorer`` to the text and return the original rows that satisfy ``condition``."""
    row_col = temp_column_name()
    return (
        scorer(docs.select(F.struct("*").alias(row_col), "text"))
        .filter(condition)
        .select(f"{row_col}.*")
    )


def _load_training_data(
    docs: DataFrame, options: Namespace, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Load the unfiltered input and its labels, since earlier steps drop the bad examples."""
    read_parquet = docs.sparkSession.read.parquet
    return read_parquet(options.input), read_parquet(options.labels).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _secret_file(text: str) -> Path:
    path = Path(text)
    if not (path.is_file() and path.read_text().strip()):
        raise ArgumentTypeError(f"{text} is missing or empty")
    return path


def _parse_source_weight(text: str) -> tuple[str, float]:
    try:
        source, weight = text.rsplit("=", 1)
        return source, float(weight)
    except ValueError:
        raise ArgumentTypeError(f"{text} should have the form SOURCE=WEIGHT") from None
