"""Chat formatting with every participant in turn as the assistant.

A dialogue of several speakers is rendered once for each of them.  In a
speaker's rendering their own turns are the assistant's and are to be learned;
all other speakers appear as users under their own names, and their turns are
masked.  System turns are instructions: they stay system turns in every
rendering, and the system is no participant.

A very long dialogue is rendered in segments of ``segment`` turns, each a row of
its own, so no task ever gathers an unbounded conversation.  A system turn that
opens the dialogue stands at the head of each later segment too.  A segment is
rendered for those who speak in it.

Defined results: turns go by their number, NULL first, then by speaker and text;
rows that repeat exactly are one turn; a NULL speaker is called "unknown" and a
NULL text is an empty turn; rows without a conv_id are one dialogue.  A dialogue of
system turns alone has no rendering.  Extra columns are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import stored
from trafficlake.operators.numbering import number_within_groups

def rotate_perspectives(conversations: DataFrame, segment: int = 256) -> DataFrame:
    """Renderings of ``conversations`` (conv_id, turn, role, text).

    One row per dialogue, segment and participant: conv_id, segment, speaker, rendered
    text, n_turns, n_learned (turns to learn) and ``learn``: start and length, in code
    points, of each passage that the loss covers (the turn's text and its end mark).
    """
    turns = conversations.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")).alias("t"),
    )
    # Only dialogues of more rows than a segment holds need their turns numbered.
    rows = conversations.groupBy(F.col("conv_id").alias("of")).agg(F.count(F.lit(1)).alias("rows"))
    long = stored(rows.where(F.col("rows") > segment).select("of"), "chat-long")
    in_long = F.col("conv_id").eqNullSafe(F.col("of"))
    short = turns.join(long, in_long, "left_anti").groupBy("conv_id", F.lit(0).cast("long").alias("segment"))
    numbered = number_within_groups(
        turns.join(long, in_long, "left_semi").distinct().select("conv_id", "t.*"), ["conv_id"], ["turn", "speaker", "text"]
    )
    turn = F.struct("turn", "speaker", "text")
    cut = numbered.groupBy("conv_id", F.floor((F.col("n") - 1) / segment).alias("segment"))
    openings = numbered.where("n = 1 AND speaker = 'system'").select(F.col("conv_id").alias("of"), F.array(turn).alias("opening"))
    segments = (
        cut.agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .join(openings, (F.col("segment") > 0) & in_long, "left")
        .drop("of")
        .unionByName(short.agg(F.array_sort(F.collect_set("t")).alias("turns")), allowMissingColumns=True)
    )
    speakers = F.array_remove(F.array_distinct(F.col("turns.speaker")), "system")
    views = segments.select(
        "conv_id",
        "segment",
        F.explode(speakers).alias("me"),
        F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat("opening", "turns")).alias("turns"),
    )
    head = (
        "CASE WHEN t.speaker = 'system' THEN '<|im_start|>system\\n' "
        "WHEN t.speaker = me THEN '<|im_start|>assistant\\n' "
        "ELSE concat('<|im_start|>user name=', regexp_replace(t.speaker, '[\\\\s<>|]+', '_'), '\\n') END"
    )
    lines = F.expr(
        f"transform(turns, t -> named_struct('head', {head}, 'body', concat(t.text, '<|im_end|>'), "
        "'mine', t.speaker = me AND t.speaker != 'system'))"
    )
    spans = F.expr(
        "aggregate(lines, named_struct('at', 0L, 'spans', CAST(array() AS array<struct<start:bigint,length:bigint>>)), "
        "(s, x) -> named_struct('at', s.at + char_length(x.head) + char_length(x.body) + 1, 'spans', "
        "IF(x.mine, array_append(s.spans, named_struct('start', s.at + char_length(x.head), "
        "'length', CAST(char_length(x.body) AS bigint))), s.spans)), s -> s.spans)"
    )
    return (
        views.withColumn("lines", lines)
        .withColumn("learn", spans)
        .select(
            "conv_id",
            "segment",
            F.col("me").alias("speaker"),
            F.expr("array_join(transform(lines, x -> concat(x.head, x.body, '\\n')), '')").alias("rendered"),
            F.size("turns").cast("long").alias("n_turns"),
            F.size("learn").cast("long").alias("n_learned"),
            "learn",
        )
    )
