"""Paragraph-level detection of license declarations.

Logistic regressions on sparse word n-grams make two predictions per sentence: which families it
names (one-vs-rest), and whether it declares a license rather than negating or mentioning one.
License names are masked for the second, so phrasing learned for one license generalizes to all.
Non-declarations are classified as `unknown`, whose probability is calibrated on held-out phrasings.
Each prediction is then validated against the family's templates.

The scan uses only the DataFrame API. Sentences without a family keyword are treated as unknown
before any shuffle; the remaining n-grams are joined with the broadcast weights and summed.
"""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log1p,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from racklens import files
from racklens.llm.columns import let
from racklens.llm.license_examples import UNKNOWN_WORD, generate_examples
from racklens.llm.license_notices import (
    CATEGORIES,
    FAMILIES,
    RESTRICTIONS,
    NORMALIZATION_RULES,
    LICENSE_NAME_PATTERNS,
    LICENSE_MARKER,
    UNKNOWN,
    LicenseFamily,
)
from racklens.scratch import materialize

# A blank line, or a newline after closing punctuation; other newlines are treated as line wraps.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?|*#%&$>]\r?\n))"
SENTENCE_BREAK = r"\s(?<=[.!?;]\s)"

# Hold out every Nth sentence frame for calibration.
_HOLDOUT_MODULUS = 4

_TEMPERATURES = (0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0, 2.5, 3.2, 4.0)
_UNKNOWN_SHIFTS = (-2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 3.0)

# The bias feature added to every sentence, and the prefix for masked n-grams.
_BIAS, _MASKED = "", "~"

_RESTRICTED = CATEGORIES.index("restricted")


@dataclass(frozen=True)
class LicenseModel:
    """Trained classifiers and their templates. The built-in lists bound the size of both tables.

    `weights` maps each `ngram` to a `weights` array: the declaration head, then one per family.
    `templates` holds the `share` of each `ngram` per `family` and `template`, with rare n-grams
    weighted highest. `masks` are the (pattern, replacement) pairs that mask license names.
    """

    families: Mapping[str, LicenseFamily]
    masks: list[tuple[str, str]]
    weights: DataFrame
    templates: DataFrame
    temperature: float
    unknown_shift: float

    @property
    def keywords(self) -> str:
        """Regex matching any family keyword, with an optional version suffix."""
        return _keyword_pattern(self.families.values())


def train_license_model(
    spark: SparkSession, families: Mapping[str, LicenseFamily] = FAMILIES
) -> LicenseModel:
    """Train a model on synthetic sentences from `license_examples`; no corpus is read.

    An initial fit holds out entire sentence frames, and its log loss on them selects the temperature
    and `unknown` prior for unseen phrasings. The final weights are then fitted on all examples.
    """
    rows = [
        (key, text, text in family.names, text in family.homonyms)
        for key, family in families.items()
        for text in family.templates()
    ]
    schema = "family string, template string, is_name boolean, is_homonym boolean"
    templates = _local_table(spark, rows, schema).withColumn(
        "words", _words(col("template"))
    )
    masks = _build_mask_rules(templates)
    template_weights = materialize(_template_ngram_weights(templates))

    schema = "text string, frame int, declares boolean, families array<string>"
    examples = _local_table(spark, generate_examples(families), schema)
    examples = materialize(examples.withColumn("words", _words(col("text"))))
    masked_ngrams = F.filter(
        _masked_ngrams(col("words"), masks), lambda ngram: ~ngram.contains(UNKNOWN_WORD)
    )
    declaration_examples = examples.select(lit(0), masked_ngrams, "declares", "frame")
    declaration_examples = materialize(
        declaration_examples.toDF("head", "ngrams", "label", "frame")
    )
    is_holdout = col("frame") % _HOLDOUT_MODULUS == 1
    initial_weights = _fit(declaration_examples.filter(~is_holdout), n_heads=1)
    calibration = _calibrate(initial_weights, declaration_examples.filter(is_holdout))

    vocabulary = sorted(
        {row.ngram for row in template_weights.select("ngram").collect()}
    )
    known_ngrams = array_intersect(
        _ngrams(col("words"), 2), split(lit(",".join(vocabulary)), ",")
    )
    heads = posexplode(lit(list(families))).alias("place", "family")
    family_examples = (
        examples.select(known_ngrams.alias("ngrams"), "families")
        .distinct()
        .select("*", heads)
    )
    family_examples = family_examples.selectExpr(
        "place + 1", "ngrams", "array_contains(families, family)"
    )
    weights = _fit(
        declaration_examples.drop("frame").union(family_examples), 1 + len(families)
    )
    return LicenseModel(
        families, masks, materialize(weights), template_weights, *calibration
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return one row per document ID, keyword-matching `paragraph` (0-based) and predicted `family`.

    A family is predicted when the calibrated `probability` that a sentence names and declares it is
    at least `min_probability`. Sentences with no such family are `unknown`. `template` is the
    family template best covered by the sentence (ties go to the last in sort order), and
    `similarity` is that coverage. A prediction is `confirmed` at `min_similarity` or above. When
    several sentences match, the most similar is used. `restricts` is true if any of them contains a
    term in `RESTRICTIONS` or declares a license outside the free families. Sentences that declare
    such a license do not need a keyword.

    Null and empty texts produce no paragraphs, and duplicate rows are counted once.
    """
    texts = docs.select(id_col, col(text_col).cast("string")).toDF("id", "text")
    paragraphs = posexplode(split("text", PARAGRAPH_BREAK)).alias("at", "text")
    sentences = explode(split("text", SENTENCE_BREAK)).alias("text")
    candidates = texts.select("id", paragraphs).select("id", "at", sentences)
    text = col("text")
    has_license_name = text.contains(LICENSE_MARKER) & text.rlike(
        "|".join(LICENSE_NAME_PATTERNS)
    )
    candidates = candidates.filter(text.rlike(model.keywords) | has_license_name)
    is_nonfree = _names_nonfree_license(text, model.families.values()).alias(
        "is_unfree"
    )
    candidates = materialize(
        candidates.select("id", "at", _words(text).alias("words"), is_nonfree)
    )

    is_restricted = col("is_unfree") | col("words").rlike("|".join(RESTRICTIONS))
    key = struct(
        "id", "at", xxhash64("words").alias("hash"), is_restricted.alias("restricts")
    )
    unique_sentences = candidates.select(key.alias("key"), "words").dropDuplicates(
        ["key"]
    )
    unmasked_ngrams = _ngrams(col("words"), 2)
    all_ngrams = concat(unmasked_ngrams, _masked_ngrams(col("words"), model.masks))
    logits = _logits(
        unique_sentences.withColumn("ngrams", all_ngrams),
        model.weights,
        1 + len(model.families),
    )
    predictions = materialize(
        logits.select("key", inline(_predictions(model, min_probability)))
    )

    known_predictions = predictions.filter(col("family") != UNKNOWN).join(
        unique_sentences, "key"
    )
    similarities = (
        known_predictions.select(
            "key", "family", explode(unmasked_ngrams).alias("ngram")
        )
        .join(broadcast(model.templates), ["ngram", "family"])
        .groupBy("key", "family", "template")
        .agg(F.round(F.sum("share"), 6).alias("similarity"))
    )
    best_match = F.max(struct("similarity", "probability", "template")).alias("best")
    return (
        predictions.join(similarities, ["key", "family"], "left")
        .fillna(0.0, ["similarity"])
        .groupBy(
            col("key.id").alias(id_col), col("key.at").alias("paragraph"), "family"
        )
        .agg(best_match, F.max("key.restricts").alias("restricts"))
        .select(id_col, "paragraph", "family", "best.*", "restricts")
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return each row's ID with `licenses`, the sorted families confirmed in its paragraphs.

    The result also includes `n_notices` and the most restrictive family as `license`, with its
    `category` and `probability`. Ties go to the highest probability, then to the last name in sort
    order. A text that mentions a restriction anywhere, such as non-commercial or research use, or
    declares a license not known to be free, is never reported as more permissive than `restricted`:
    without a confirmed notice at least that restrictive, it is `unknown`.

    Texts with no confirmed notice, including null and empty ones, are also `unknown`. In both cases
    the probability is null. Texts are never truncated. Each input row produces one output row, and
    rows with the same ID (including null) share their findings. Other columns are ignored.
    """
    severities = [
        CATEGORIES.index(family.category) for family in model.families.values()
    ]
    severity = map_from_arrays(lit(list(model.families)), lit(severities))[
        col("family")
    ]
    probability = F.round("probability", 9).alias("probability")
    notice = when(
        col("confirmed"), struct(severity.alias("severity"), probability, "family")
    )
    is_reportable = ~F.max("restricts") | (F.max(notice)["severity"] >= _RESTRICTED)
    texts = docs.select(id_col, text_col).toDF("id", "text")
    findings = (
        classify_paragraphs(texts, model, "id", **options)
        .filter("confirmed OR restricts")
        .groupBy(col("id").alias("found_id"))
        .agg(
            sort_array(collect_set(notice["family"])).alias("licenses"),
            count(notice).alias("n_notices"),
            when(is_reportable, F.max(notice)).alias("strictest"),
        )
    )
    category = get(lit(list(CATEGORIES)), "strictest.severity")
    return texts.join(findings, col("id").eqNullSafe(col("found_id")), "left").select(
        col("id").alias(id_col),
        coalesce("strictest.family", lit(UNKNOWN)).alias("license"),
        coalesce(category, lit(UNKNOWN)).alias("category"),
        "strictest.probability",
        coalesce("licenses", array()).alias("licenses"),
        coalesce("n_notices", lit(0)).alias("n_notices"),
    )


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a model written by `save_model`."""
    return files.exists(spark, f"{folder}/model.json")


def save_model(spark: SparkSession, model: LicenseModel, folder: str) -> None:
    """Save a model and its families. Raise `FileExistsError` if `folder` already has a model."""
    if has_model(spark, folder):
        raise FileExistsError(f"{folder} holds a model")
    model.weights.write.parquet(f"{folder}/weights")
    model.templates.write.parquet(f"{folder}/templates")
    metadata = {
        "families": {name: asdict(family) for name, family in model.families.items()},
        "masks": model.masks,
        "temperature": model.temperature,
        "unknown_shift": model.unknown_shift,
    }
    files.write_text_atomically(spark, folder, "model.json", json.dumps(metadata))


def load_model(spark: SparkSession, folder: str) -> LicenseModel:
    """Load the model written to `folder` by `save_model`."""
    metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
    families = {
        name: LicenseFamily(**family)
        for name, family in metadata.pop("families").items()
    }
    tables = {
        name: spark.read.parquet(f"{folder}/{name}")
        for name in ("weights", "templates")
    }
    return LicenseModel(families, **tables, **metadata)


def _local_table(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    """Build a small DataFrame from a literal, avoiding the Python worker `createDataFrame` starts."""
    schema = StructType.fromDDL(columns)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.sql("SELECT 1").select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def _keyword_pattern(families: Iterable[LicenseFamily]) -> str:
    keywords = {keyword.lower() for family in families for keyword in family.keywords}
    alternation = "|".join(
        r"\W{1,9}".join(map(re.escape, keyword.split())) for keyword in sorted(keywords)
    )
    return rf"(?i)(?<![a-z])(?:{alternation})(?:v?[0-9]|(?![a-z]))"


def _names_nonfree_license(text: Column, families: Iterable[LicenseFamily]) -> Column:
    """Return whether the text declares a license whose name matches no free family's keywords."""
    free_pattern = _keyword_pattern(
        family for family in families if CATEGORIES.index(family.category) < _RESTRICTED
    )
    names = concat(
        *(regexp_extract_all(text, lit(pattern)) for pattern in LICENSE_NAME_PATTERNS)
    )
    return text.contains(LICENSE_MARKER) & exists(
        names, lambda name: ~name.rlike(free_pattern)
    )


def _apply_replacements(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def _words(text: Column) -> Column:
    """Normalize text to a space-separated string of words and question marks."""
    normalized = _apply_replacements(lower(text), NORMALIZATION_RULES)
    return array_join(regexp_extract_all(normalized, lit(r"[a-z\xdf-ɏ]+|\?"), 0), " ")


def _ngrams(words: Column, max_n: int) -> Column:
    """Return the distinct n-grams of up to `max_n` words from a space-separated string."""

    def build_ngrams(tokens: Column) -> Column:
        def ngrams_at(_: Column, index: Column) -> Column:
            window = [get(tokens, index + offset) for offset in range(max_n)]
            return array(*(concat_ws(" ", *window[: n + 1]) for n in range(max_n)))

        return array_distinct(flatten(transform(tokens, ngrams_at)))

    return let(split(words, " "), build_ngrams)


def _masked_ngrams(words: Column, masks: Iterable[tuple[str, str]]) -> Column:
    """Return 1- to 3-grams with license names masked and sentence boundaries marked."""
    padded = concat(lit("^ "), _apply_replacements(words, masks), lit(" $"))
    return transform(_ngrams(padded, 3), lambda ngram: concat(lit(_MASKED), ngram))


def _build_mask_rules(templates: DataFrame) -> list[tuple[str, str]]:
    """Build rules that replace license names with `NAME license` and homonyms with `NAME`."""
    rows = sorted(templates.collect(), key=lambda row: (-len(row.words), row.words))
    names, homonyms = (
        [r.words for r in rows if r[flag]] for flag in ("is_name", "is_homonym")
    )
    rules = [
        (names, "(?: style)?(?: license)?", "NAME license"),
        (homonyms, "(?: style)?", "NAME"),
    ]
    return [
        (rf"\b(?:{'|'.join(terms)}){suffix}\b", mask)
        for terms, suffix, mask in rules
        if terms
    ]


def _template_ngram_weights(templates: DataFrame) -> DataFrame:
    """Weight each n-gram by its inverse family frequency, normalized per template."""
    ngram = explode(_ngrams(col("words"), 2)).alias("ngram")
    n_families = size(collect_set("family").over(Window.partitionBy("ngram")))
    share = col("rarity") / F.sum("rarity").over(
        Window.partitionBy("family", "template")
    )
    return (
        templates.select("family", "template", ngram)
        .withColumn("rarity", 1 / n_families)
        .select("ngram", "family", "template", share.alias("share"))
    )


def _fit(examples: DataFrame, n_heads: int) -> DataFrame:
    """Fit weights for every `head` from `ngrams` and `label`, in one model with disjoint features."""
    ngrams = array_append("ngrams", _BIAS)
    terms = transform(ngrams, lambda ngram: concat_ws(":", "head", ngram)).alias(
        "terms"
    )
    # The training set is small, and a single sorted partition makes the weights deterministic.
    training_df = examples.select(terms, col("label").cast("int")).coalesce(1)
    training_df = materialize(training_df.sortWithinPartitions("terms", "label"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(
        training_df
    )
    estimator = LogisticRegression(
        regParam=2e-5, fitIntercept=False, standardization=False
    )
    lr_model = estimator.setMaxIter(40).fit(vectorizer.transform(training_df))
    weights = {}
    for term, weight in zip(
        vectorizer.vocabulary, lr_model.coefficients.toArray().tolist()
    ):
        head, ngram = term.split(":")
        weights.setdefault(ngram, [0.0] * n_heads)[int(head)] = weight
    schema = "ngram string, weights array<double>"
    return _local_table(examples.sparkSession, weights.items(), schema)


def _logits(sentences: DataFrame, weights: DataFrame, n_heads: int) -> DataFrame:
    """Compute the `logits` array per `key` as sparse dot products of its `ngrams` and the weights."""
    features = sentences.select(
        "key", explode(array_append("ngrams", _BIAS)).alias("ngram")
    )
    sums = array(*(F.sum(col("weights")[head]) for head in range(n_heads)))
    return (
        features.join(broadcast(weights), "ngram")
        .groupBy("key")
        .agg(sums.alias("logits"))
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _predictions(model: LicenseModel, min_probability: float) -> Column:
    """Convert `logits` to (`family`, `probability`) structs meeting the threshold, else `unknown`."""
    declaration_prob = _sigmoid(
        (col("logits")[0] - model.unknown_shift) / model.temperature
    )

    def score_family(family: Column, index: Column) -> Column:
        probability = declaration_prob * _sigmoid(col("logits")[index + 1])
        return struct(family.alias("family"), probability.alias("probability"))

    def apply_threshold(scores: Column) -> Column:
        accepted = F.filter(
            scores, lambda score: score["probability"] >= min_probability
        )
        unknown_prob = 1 - array_max(scores["probability"])
        unknown = struct(
            lit(UNKNOWN).alias("family"), unknown_prob.alias("probability")
        )
        return when(size(accepted) > 0, accepted).otherwise(array(unknown))

    return let(transform(lit(list(model.families)), score_family), apply_threshold)


def _calibrate(weights: DataFrame, holdout_df: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and logit shift toward `unknown` that minimize log loss."""
    sentences = holdout_df.select(
        struct("ngrams", "label").alias("key"), "ngrams"
    ).distinct()
    logit = (col("logits")[0] - col("shift")) / col("temperature")
    loss = log1p(exp(when(col("key.label"), -logit).otherwise(logit)))
    return (
        _logits(sentences, weights, 1)
        .withColumn("temperature", explode(lit(list(_TEMPERATURES))))
        .withColumn("shift", explode(lit(list(_UNKNOWN_SHIFTS))))
        .groupBy("temperature", "shift")
        .agg(avg(loss).alias("loss"))
        .orderBy("loss", "temperature", "shift")
        .first()[:2]
    )
