"""Answer records: current versions, per-question statistics and delays.

Answers are refetched over time, so every analysis starts from
``latest_versions`` (one row per answer, the latest fetch).  Per-question
figures are grouped aggregates, reduced in every map task, so a question with
a very large number of answers costs one partial row per task; questions are
joined afterwards with one row per key on each side.  Where an answer has to
be compared with its question's other answers (the rank of the accepted
answer), the accepted answer is joined to its question's answers and the
earlier ones are counted, instead of sorting a question's answers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qaflow.operators.dedup import with_position
from qaflow.session import shared_dir

ANSWER_COLUMNS = ["answer_id", "question_id", "creation_date", "score", "is_accepted", "owner_user_id", "fetched_at"]


def latest_versions(answers: DataFrame) -> DataFrame:
    """One row per answer_id: the stored row with the latest fetched_at."""
    payload = [c for c in ANSWER_COLUMNS if c != "answer_id"]
    best = answers.groupBy("answer_id").agg(F.max_by(F.struct(*payload), "fetched_at").alias("_r"))
    return best.select("answer_id", *[F.col("_r").getField(c).alias(c) for c in payload])


def per_question(answers: DataFrame) -> DataFrame:
    """question_id, answers, accepted_answer_id, max_answer_score, first_answer_at."""
    return answers.groupBy("question_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("answers"),
        F.min(F.when(F.col("is_accepted"), F.col("answer_id"))).alias("accepted_answer_id"),
        F.max("score").alias("max_answer_score"),
        F.min("creation_date").alias("first_answer_at"))


def question_answer_stats(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Every question (non-null id) with its answer statistics; 0 answers when none."""
    stats = per_question(answers)
    ids = questions.where(F.col("question_id").isNotNull()).select("question_id")
    return (ids.join(stats, "question_id", "left")
            .select("question_id", F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
                    "accepted_answer_id", "max_answer_score", "first_answer_at"))


def answer_delays(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """question_id, first_answer_at, delay_seconds, answers for dated questions with answers."""
    stats = per_question(answers)
    dated = questions.where(F.col("question_id").isNotNull() & F.col("creation_date").isNotNull())
    return (dated.select("question_id", "creation_date").join(stats, "question_id")
            .select("question_id", "first_answer_at",
                    (F.col("first_answer_at") - F.col("creation_date")).cast("bigint").alias("delay_seconds"),
                    "answers"))


def accepted_delay(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """question_id, accepted_answer_id, delay_seconds, answer_rank of the accepted answer."""
    accepted = (answers.where(F.col("is_accepted")).groupBy("question_id")
                .agg(F.min_by(F.struct("answer_id", "creation_date"), "answer_id").alias("_a"))
                .select("question_id", F.col("_a.answer_id").alias("accepted_answer_id"),
                        F.col("_a.creation_date").alias("accepted_at")))
    dated = (questions.where(F.col("question_id").isNotNull() & F.col("creation_date").isNotNull())
             .select("question_id", "creation_date"))
    target = dated.join(accepted, "question_id")
    # Answers of earlier minutes are counted per minute before the join; only those of the accepted
    # answer's own minute are compared one by one, so a question's answers never meet in one task.
    minute = F.floor(F.col("_at") / 60)
    placed = answers.select("question_id", "answer_id", F.col("creation_date").alias("_at")).withColumn("_minute", minute)
    wanted = target.select("question_id", "accepted_answer_id", "accepted_at",
                           F.floor(F.col("accepted_at") / 60).alias("_accepted_minute"))
    before = (placed.groupBy("question_id", "_minute").agg(F.count(F.lit(1)).alias("_n"))
              .join(wanted, "question_id").where(F.col("_minute") < F.col("_accepted_minute"))
              .select("question_id", "_n"))
    same = (placed.join(wanted.withColumnRenamed("_accepted_minute", "_minute"), ["question_id", "_minute"])
            .where((F.col("_at") < F.col("accepted_at"))
                   | ((F.col("_at") == F.col("accepted_at")) & (F.col("answer_id") < F.col("accepted_answer_id"))))
            .select("question_id", F.lit(1).cast("bigint").alias("_n")))
    earlier = before.unionByName(same).groupBy("question_id").agg(F.sum("_n").alias("_before"))
    return (target.join(earlier, "question_id", "left")
            .select("question_id", "accepted_answer_id",
                    (F.col("accepted_at") - F.col("creation_date")).cast("bigint").alias("delay_seconds"),
                    (F.coalesce("_before", F.lit(0)) + 1).cast("bigint").alias("answer_rank")))


def delay_percentiles_by_tag(delays: DataFrame, tags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """tag, questions, p50_delay, p90_delay from per-question delays and (question_id, tag) rows."""
    tagged = tags.join(delays.select("question_id", "delay_seconds"), "question_id")
    agg = tagged.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("questions"),
        F.percentile_approx("delay_seconds", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("tag", "questions", F.col("q")[0].cast("bigint").alias("p50_delay"),
                      F.col("q")[1].cast("bigint").alias("p90_delay"))


def answer_count_check(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """recorded answer_count against fetched answers, overall and up to the copy's capture minute."""
    qs = (questions.where(F.col("question_id").isNotNull())
          .select("question_id", F.col("answer_count").alias("recorded"),
                  (F.unix_seconds("captured_at") + 60).alias("_until")))
    # Capture ends fall on whole minutes, so answers are counted per minute before they meet their question.
    per_minute = (answers.groupBy("question_id", F.floor(F.col("creation_date") / 60).alias("_minute"))
                  .agg(F.count(F.lit(1)).alias("_answers")))
    per_q = (per_minute.join(qs.select("question_id", "_until"), "question_id").groupBy("question_id")
             .agg(F.sum("_answers").alias("_n"),
                  F.sum(F.when(F.col("_minute") * 60 < F.col("_until"), F.col("_answers"))).alias("_by")))
    out = qs.join(per_q, "question_id", "left")
    fetched = F.coalesce("_n", F.lit(0)).cast("bigint")
    by_capture = F.when(F.col("_until").isNotNull(), F.coalesce("_by", F.lit(0))).cast("bigint")
    out = out.select("question_id", "recorded", fetched.alias("fetched"), by_capture.alias("fetched_by_capture"))
    status = (F.when(F.col("recorded").isNull() | F.col("fetched_by_capture").isNull(), F.lit("unknown"))
              .when(F.col("recorded") == F.col("fetched_by_capture"), F.lit("match"))
              .when(F.col("fetched_by_capture") < F.col("recorded"), F.lit("fewer_fetched"))
              .otherwise(F.lit("more_fetched")))
    return out.withColumn("status", status)


def orphans(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers whose question_id matches no dataset question."""
    ids = questions.where(F.col("question_id").isNotNull()).select("question_id")
    return answers.join(ids, "question_id", "left_anti").select("answer_id", "question_id", "creation_date")


def top_answerers(answers: DataFrame) -> DataFrame:
    """owner_user_id, answers, accepted, total_score, rank (answers, score desc; id asc)."""
    per_user = (answers.where(F.col("owner_user_id").isNotNull()).groupBy("owner_user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("answers"),
        F.count(F.when(F.col("is_accepted"), 1)).cast("bigint").alias("accepted"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score")))
    order = [F.col("answers").desc(), F.col("total_score").desc(), F.col("owner_user_id").asc()]
    return with_position(per_user, order, "rank")


def score_ranks(answers: DataFrame) -> DataFrame:
    """question_id, answer_id, score, is_accepted, score_rank and accepted_is_best of every answer.

    Ranks come from the number of answers per question and score.  A question with very many answers has few different
    scores, so no task has to sort its answers.
    """
    scores = answers.groupBy("question_id", "score").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("is_accepted"), F.col("answer_id"))).alias("accepted"))
    question = Window.partitionBy("question_id")
    higher = question.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_accepted = F.min(F.when(F.col("accepted").isNotNull(), F.struct("accepted", "score"))).over(question)
    shared_dir(answers.sparkSession)    # checkpoints need the shared folder to be set
    ranks = scores.select("question_id", "score", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("score_rank"),
                          (first_accepted.getField("score") == F.max("score").over(question)).alias("accepted_is_best")).checkpoint()
    return answers.join(ranks, ["question_id", "score"]).select(
        "question_id", "answer_id", "score", "is_accepted", "score_rank", "accepted_is_best")


ANSWER_WAITS = {"within_1h": 3_600, "within_1d": 86_400, "within_7d": 604_800}


def answered_within(questions: DataFrame, answers: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tag, how likely a question gets its first answer within an hour, a day or a week.

    Questions still without an answer count as waiting up to the latest answer of all, and no longer (the Kaplan-Meier
    estimate): at each time at which answers came, the share of questions answered among those that had waited so long.
    ``tags`` has each tag of a question once.  Only counts per tag and second are sorted, and waits beyond a week are one count.
    """
    end = answers.agg(F.max("creation_date").alias("t")).first().t
    first = answers.groupBy("question_id").agg(F.min("creation_date").alias("first_answer_at"))
    asked = questions.where(F.col("question_id").isNotNull() & (F.col("creation_date") <= F.lit(end)))
    answered = F.col("first_answer_at").isNotNull()
    wait = F.greatest(F.lit(0), F.coalesce("first_answer_at", F.lit(end).cast("bigint")) - F.col("creation_date"))
    beyond = max(ANSWER_WAITS.values()) + 1
    waits = asked.join(first, "question_id", "left").select("question_id", answered.alias("answered"), F.least(wait, F.lit(beyond)).alias("wait"))
    counts = waits.join(tags, "question_id").groupBy("tag", "wait").agg(F.count(F.lit(1)).alias("n"), F.count_if("answered").alias("came"))
    longer = Window.partitionBy("tag").orderBy(F.col("wait").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = counts.withColumn("still", 1 - F.col("came") / F.sum("n").over(longer))
    within = [(1 - F.coalesce(F.product(F.when((F.col("came") > 0) & (F.col("wait") <= most), F.col("still"))), F.lit(1.0))).alias(name)
              for name, most in ANSWER_WAITS.items()]
    return steps.groupBy("tag").agg(F.sum("n").alias("questions"), F.sum("came").alias("answered"), *within)
