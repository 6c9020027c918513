"""Approximate name join (similarity join) without comparing all pairs.

Candidate pairs come from prefix filtering over character multisets (Bayardo et al.,
"Scaling up all pairs similarity search", 2007; Xiao et al., PPJoin, 2008). Every score of
at least 90 (see ``civiclake.functions.similarity``) implies a large character overlap:

* R(a, b) >= 90 needs LCS >= 0.45 (|a| + |b|), hence overlap(a, b) >= 9/11 |a|;
* 0.95 R(sorted tokens) >= 90 needs overlap >= 0.9 |sorted tokens of a|;
* 0.95 T >= 90 needs overlap >= 0.9 |distinct sorted tokens| of a or of b
  (A and B have the multiset of the distinct tokens);
* the substring case (1.5 <= q <= 8) needs every bigram of the shorter in the longer, so
  the shorter name's rarest bigram is probed against the longer names' bigrams.

If overlap(X, Y) >= o, then among the first |X| - o + 1 characters of X, in any fixed global
order, at least one is in Y. So joining each string's *prefix* elements against the other
side's *full* element set, in both directions, finds every qualifying pair: the filter is
exact, not a heuristic. Elements are (character, occurrence) so multisets are handled, and
the global order puts characters that are rare among the choices first, which keeps the
prefixes selective. Length conditions are applied in the join, and substring pairs are
decided by ``instr`` in the JVM; only pairs with length ratio below 1.5 reach the Python
scorer, which first drops pairs whose character overlap bounds the score below 90.

Each probe of a key joins at most the elements of the (bounded) choice side, so the work
grows linearly with the number of distinct keys; there is no cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclake.functions.similarity import score_pairs
from civiclake.operators.materialize import materialize

# Lowest cutoff the prefix bounds above are derived for.
MIN_CUTOFF = 90.0

# Longest text whose bigram overlap bound can be zero (floor(0.636 * 3) - 1 = 0).
SHORT_TEXT = 3

# Overlap fractions (numerator, denominator) per variant: raw text, sorted tokens,
# distinct sorted tokens.
_VARIANT_OVERLAP = {0: (9, 11), 1: (9, 10), 2: (9, 10)}


ALL_VARIANTS = (0, 1, 2)


def _variants(name: F.Column, variants: tuple[int, ...]) -> F.Column:
    tokens = F.filter(F.split(name, r"(?U)\s+"), lambda t: t != "")
    texts = {
        0: name,
        1: F.array_join(F.array_sort(tokens), " "),
        2: F.array_join(F.array_sort(F.array_distinct(tokens)), " "),
    }
    return F.array(*[F.struct(F.lit(i).alias("variant"), texts[i].alias("text")) for i in variants])


def char_ranks(names: DataFrame, name_col: str) -> DataFrame:
    """Document frequency of each character among ``names``: (c, freq)."""
    chars = names.select(F.explode(F.array_distinct(F.regexp_extract_all(F.col(name_col), F.lit("(?s)."), 0))).alias("c"))
    return chars.groupBy("c").agg(F.count(F.lit(1)).alias("freq"))


def _tokens(name: F.Column) -> F.Column:
    return F.filter(F.split(name, r"(?U)\s+"), lambda t: t != "")


def token_ranks(names: DataFrame, name_col: str) -> DataFrame:
    """Document frequency of each token among ``names``: (token, tfreq)."""
    toks = names.select(F.explode(F.array_distinct(_tokens(F.col(name_col)))).alias("token"))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("tfreq"))


def signatures(
    names: DataFrame, name_col: str, ranks: DataFrame, variants: tuple[int, ...] = ALL_VARIANTS
) -> DataFrame:
    """One row per (name, variant, element): name, len, variant, tlen, c, k, idx, plen.

    len is the name's length, tlen the variant text's length, idx the element's position in
    the global order (1 = rarest) and plen the prefix length for the variant's overlap bound.
    """
    base = names.select(F.col(name_col).alias("name")).where(F.length("name") > 0)
    v = base.select("name", F.length("name").alias("len"), F.explode(_variants(F.col("name"), variants)).alias("v"))
    v = v.select("name", "len", F.col("v.variant").alias("variant"), F.col("v.text").alias("text"))
    num = F.when(F.col("variant") == 0, F.lit(_VARIANT_OVERLAP[0][0])).otherwise(F.lit(_VARIANT_OVERLAP[1][0]))
    den = F.when(F.col("variant") == 0, F.lit(_VARIANT_OVERLAP[0][1])).otherwise(F.lit(_VARIANT_OVERLAP[1][1]))
    v = v.withColumn("tlen", F.length("text")).withColumn("plen", F.col("tlen") - F.floor(F.col("tlen") * num / den) + 1)
    e = v.select(
        "name", "len", "variant", "tlen", "plen",
        F.posexplode(F.regexp_extract_all("text", F.lit("(?s)."), 0)).alias("pos", "c"),
    )
    e = e.join(ranks, "c", "left").withColumn("freq", F.coalesce("freq", F.lit(0)))
    e = e.repartition("name")
    w_occ = Window.partitionBy("name", "variant", "c").orderBy("pos")
    e = e.withColumn("k", F.row_number().over(w_occ))
    w_ord = Window.partitionBy("name", "variant").orderBy("freq", "c", "k")
    e = e.withColumn("idx", F.row_number().over(w_ord))
    return e.select("name", "len", "variant", "tlen", "c", "k", "idx", "plen")


# Guaranteed shared bigrams per variant (coefficient, offset): a pair with
# LCS >= t (|x| + |y|) shares at least 3 LCS - |x| - |y| - 1 bigram occurrences (each
# character outside the LCS breaks at most two bigrams of x, each gap filled in y one
# more), which with the length bounds above gives at least c |x| - 1 for either side.
# The coefficients are rounded down: 0.35 * 20/11 for the raw text, 8/19 * 1.9 for the
# token texts.
_BIGRAM_OVERLAP = {0: 0.636, 1: 0.7999, 2: 0.7999}


def bigram_overlap_floor(variant: F.Column, tlen: F.Column) -> F.Column:
    """Bigram occurrences a qualifying partner must share with a text of length ``tlen``."""
    coef = F.when(variant == 0, F.lit(_BIGRAM_OVERLAP[0])).otherwise(F.lit(_BIGRAM_OVERLAP[1]))
    return F.floor(coef * tlen) - 1


def bigram_signatures(
    names: DataFrame, name_col: str, granks: DataFrame, variants: tuple[int, ...] = ALL_VARIANTS
) -> DataFrame:
    """One row per (name, variant, bigram occurrence): name, len, variant, tlen, g, k, idx, plen, short.

    Bigram occurrences are ordered rarest first; the first ``plen`` form the prefix. Texts
    too short to guarantee a shared bigram are flagged ``short`` (and probed by characters).
    """
    base = names.select(F.col(name_col).alias("name")).where(F.length("name") > 0)
    v = base.select("name", F.length("name").alias("len"), F.explode(_variants(F.col("name"), variants)).alias("v"))
    v = v.select("name", "len", F.col("v.variant").alias("variant"), F.col("v.text").alias("text"))
    v = v.withColumn("tlen", F.length("text"))
    o = bigram_overlap_floor(F.col("variant"), F.col("tlen"))
    v = v.withColumn("short", o <= 0).withColumn("plen", F.col("tlen") - o)
    chars = F.regexp_extract_all("text", F.lit("(?s)."), 0)
    bigrams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(chars) - 1, F.lit(1))),
        lambda i: F.concat(F.element_at(chars, i), F.element_at(chars, i + 1)),
    )
    e = v.where(F.col("tlen") >= 2).select(
        "name", "len", "variant", "tlen", "plen", "short", F.posexplode(bigrams).alias("pos", "g")
    )
    e = e.join(granks, "g", "left").withColumn("gfreq", F.coalesce("gfreq", F.lit(0)))
    e = e.repartition("name")
    e = e.withColumn("k", F.row_number().over(Window.partitionBy("name", "variant", "g").orderBy("pos")))
    e = e.withColumn("idx", F.row_number().over(Window.partitionBy("name", "variant").orderBy("gfreq", "g", "k")))
    return e.select("name", "len", "variant", "tlen", "g", "k", "idx", "plen", "short")


def token_signatures(names: DataFrame, name_col: str, tranks: DataFrame) -> DataFrame:
    """One row per (name, distinct token): name, len, token, prefix.

    ``prefix`` marks the rarest tokens whose lengths (plus one space each) first exceed a
    tenth of the distinct-token text; a pair whose shared tokens make up 90% of one side's
    distinct-token text must share one of that side's prefix tokens.
    """
    base = names.select(F.col(name_col).alias("name")).where(F.length("name") > 0)
    toks = F.array_distinct(_tokens(F.col("name")))
    t = base.select(
        "name",
        F.length("name").alias("len"),
        F.length(F.array_join(F.array_sort(toks), " ")).alias("dlen"),
        F.explode(toks).alias("token"),
    )
    t = t.join(tranks, "token", "left").withColumn("tfreq", F.coalesce("tfreq", F.lit(0)))
    w = Window.partitionBy("name").orderBy("tfreq", "token").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.length("token") + 1).over(w), F.lit(0))
    t = t.withColumn("prefix", before * 10 <= F.col("dlen"))
    return t.select("name", "len", "token", "prefix")


def _grams(name: F.Column) -> F.Column:
    """Distinct character bigrams of a name, plus its single characters."""
    chars = F.regexp_extract_all(name, F.lit("(?s)."), 0)
    bigrams = F.transform(F.sequence(F.lit(1), F.greatest(F.size(chars) - 1, F.lit(1))), lambda i: F.concat(F.element_at(chars, i), F.element_at(chars, i + 1)))
    bigrams = F.filter(bigrams, lambda g: F.length(g) == 2)
    return F.array_distinct(F.concat(bigrams, chars))


def gram_ranks(names: DataFrame, name_col: str) -> DataFrame:
    """Document frequency of each bigram and character among ``names``: (g, gfreq)."""
    g = names.select(F.explode(_grams(F.col(name_col))).alias("g"))
    return g.groupBy("g").agg(F.count(F.lit(1)).alias("gfreq"))


def gram_signatures(names: DataFrame, name_col: str, granks: DataFrame) -> DataFrame:
    """One row per (name, gram): name, len, g, probe. ``probe`` marks the name's rarest
    bigram (its only character for one-character names): if the name is a substring of
    another, the other holds that gram."""
    base = names.select(F.col(name_col).alias("name")).where(F.length("name") > 0)
    g = base.select("name", F.length("name").alias("len"), F.explode(_grams(F.col("name"))).alias("g"))
    g = g.join(granks, "g", "left").withColumn("gfreq", F.coalesce("gfreq", F.lit(0)))
    eligible = (F.length("g") == 2) | (F.col("len") == 1)
    best = g.where(eligible).groupBy("name").agg(F.min(F.struct("gfreq", "g")).alias("b"))
    g = g.join(best.select("name", F.col("b.g").alias("probe_g")), "name", "left")
    return g.select("name", "len", "g", (F.col("g") == F.col("probe_g")).alias("probe"))


def _pairs(j: DataFrame, prefix_is_left: bool) -> DataFrame:
    left, right = ("p_name", "f_name") if prefix_is_left else ("f_name", "p_name")
    return j.select(F.col(left).alias("left"), F.col(right).alias("right"))


def _near(a_len: str, b_len: str, num: int, den: int) -> F.Column:
    """den * shorter >= num * longer (ratio of the shorter to the longer at least num/den)."""
    return F.least(a_len, b_len) * den >= F.greatest(a_len, b_len) * num


def _candidates(
    lsig: DataFrame,
    rsig: DataFrame,
    ltok: DataFrame | None,
    rtok: DataFrame | None,
    lgram: DataFrame,
    rgram: DataFrame,
    lbig: DataFrame,
    rbig: DataFrame,
) -> DataFrame:
    """Distinct candidate pairs (left, right) holding every pair that can score 90 or more."""
    def side(sig: DataFrame, tag: str) -> DataFrame:
        return sig.select(
            F.col("name").alias(f"{tag}_name"), F.col("len").alias(f"{tag}_len"), "variant",
            F.col("tlen").alias(f"{tag}_tlen"), "c", "k", F.col("idx").alias(f"{tag}_idx"),
            F.col("plen").alias(f"{tag}_plen"),
        )

    raw_near = (F.greatest("p_len", "f_len") * 2) < (F.least("p_len", "f_len") * 3)
    variant_near = ((F.col("variant") == 0) & _near("p_tlen", "f_tlen", 9, 11)) | (
        (F.col("variant") != 0) & _near("p_tlen", "f_tlen", 9, 10)
    )

    def bside(sig: DataFrame, tag: str) -> DataFrame:
        return sig.where(F.col("idx") <= F.col("plen")).select(
            F.col("name").alias(f"{tag}_name"), F.col("len").alias(f"{tag}_len"), "variant",
            F.col("tlen").alias(f"{tag}_tlen"), "g", "k", F.col("short").alias(f"{tag}_short"),
        )

    # Symmetric bounds (raw ratio, sorted-token ratio, token-set ratio of the full texts):
    # both sides must share a bigram within their prefixes.
    both = bside(lbig, "p").join(bside(rbig, "f"), ["variant", "g", "k"]).where(raw_near & variant_near)
    # Texts too short to guarantee a shared bigram on both sides fall back to characters.
    short_names = lbig.where("short").select("name", "variant").distinct()
    rshort_names = rbig.where("short").select("name", "variant").distinct()
    lp = side(lsig, "p").where(F.col("p_idx") <= F.col("p_plen")).join(
        short_names.withColumnRenamed("name", "p_name"), ["p_name", "variant"], "left_semi"
    )
    rp = side(rsig, "f").where(F.col("f_idx") <= F.col("f_plen")).join(
        rshort_names.withColumnRenamed("name", "f_name"), ["f_name", "variant"], "left_semi"
    )
    tiny = lp.join(rp, ["variant", "c", "k"]).where(raw_near & variant_near)
    cands = [_pairs(both, True), _pairs(tiny, True)]
    # Substring pairs: the rarest bigram of the shorter name occurs in the longer.
    for probe_side, full_side, is_left in ((lgram, rgram, True), (rgram, lgram, False)):
        p = probe_side.where("probe").select(F.col("name").alias("p_name"), F.col("len").alias("p_len"), "g")
        f = full_side.select(F.col("name").alias("f_name"), F.col("len").alias("f_len"), "g")
        sub = p.join(f, "g").where(
            (F.col("p_len") < F.col("f_len")) & ~raw_near & (F.col("f_len") <= F.col("p_len") * 8)
        )
        cands.append(_pairs(sub, is_left))
    # Token-set pairs whose shared tokens cover 90% of one side: a prefix token of that
    # side is a token of the other.
    if ltok is not None and rtok is not None:
        for prefix_side, full_side, is_left in ((ltok, rtok, True), (rtok, ltok, False)):
            p = prefix_side.where("prefix").select(F.col("name").alias("p_name"), F.col("len").alias("p_len"), "token")
            f = full_side.select(F.col("name").alias("f_name"), F.col("len").alias("f_len"), "token")
            cands.append(_pairs(p.join(f, "token").where(raw_near), is_left))
    out = cands[0]
    for c in cands[1:]:
        out = out.unionByName(c)
    return out.distinct()


def similarity_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    cutoff: float = MIN_CUTOFF,
    ranks: DataFrame | None = None,
    variants: tuple[int, ...] = ALL_VARIANTS,
    token_probe: bool = True,
) -> DataFrame:
    """Every pair (left, right, score) of non-empty names scoring at least ``cutoff``.

    Inputs may hold repeated names; the output has one row per distinct pair. With all
    three variants and the token probe the result is exact. ``variants=(0,)`` probes the
    raw text only: it is cheaper and can miss only pairs whose score rests on the sorted-
    token scores alone; every returned pair still carries its exact score.
    """
    if cutoff < MIN_CUTOFF:
        raise ValueError(f"cutoff must be at least {MIN_CUTOFF}, got {cutoff}")
    lnames = left.select(F.col(left_col).alias("name")).where(F.col("name").isNotNull()).distinct().transform(materialize)
    rnames = right.select(F.col(right_col).alias("name")).where(F.col("name").isNotNull()).distinct().transform(materialize)
    # Rank tables are aggregates of the choice side (bounded by its alphabet, vocabulary
    # and bigrams); adaptive execution broadcasts them while small. Signatures feed probes in both
    # directions and the candidates feed two scorers, so each is materialized once in the
    # checkpoint folder instead of being recomputed per use.
    if ranks is None:
        ranks = char_ranks(rnames, "name")
    # Character signatures serve only texts too short to share a bigram (3 characters or
    # fewer; token texts never exceed the raw length).
    short_len = F.length("name") <= SHORT_TEXT
    lsig = signatures(lnames.where(short_len), "name", ranks, variants).transform(materialize)
    rsig = signatures(rnames.where(short_len), "name", ranks, variants).transform(materialize)
    ltok = rtok = None
    if token_probe:
        tranks = token_ranks(rnames, "name")
        ltok = token_signatures(lnames, "name", tranks).transform(materialize)
        rtok = token_signatures(rnames, "name", tranks).transform(materialize)
    granks = gram_ranks(rnames, "name")
    lgram = gram_signatures(lnames, "name", granks).transform(materialize)
    rgram = gram_signatures(rnames, "name", granks).transform(materialize)
    lbig = bigram_signatures(lnames, "name", granks, variants).transform(materialize)
    rbig = bigram_signatures(rnames, "name", granks, variants).transform(materialize)
    cand = _candidates(lsig, rsig, ltok, rtok, lgram, rgram, lbig, rbig).transform(materialize)
    la, lb = F.length("left"), F.length("right")
    long_, short = F.greatest(la, lb), F.least(la, lb)
    near = (long_ * 2 < short * 3) & (F.col("left") != F.col("right"))
    contained = F.when(la <= lb, F.instr("right", F.col("left"))).otherwise(F.instr("left", F.col("right"))) > 0
    # Python scores only the pairs of similar length; equal names score 100 and
    # lopsided pairs score 90 exactly when one contains the other, both decided in the JVM.
    jvm_scored = cand.where(~near).withColumn(
        "score",
        F.when(F.col("left") == F.col("right"), F.lit(100.0)).when(contained & (long_ <= short * 8), F.lit(90.0)),
    )
    # Python drops near pairs whose character overlap cannot reach 90 before any LCS.
    py_scored = cand.where(near).withColumn("score", score_pairs(F.col("left"), F.col("right"), at_least_90=True))
    scored = jvm_scored.unionByName(py_scored)
    return scored.where(F.col("score") >= F.lit(cutoff))


def best_match(
    keys: DataFrame,
    key_col: str,
    choices: DataFrame,
    choice_col: str,
    rank_col: str,
    cutoff: float = MIN_CUTOFF,
) -> DataFrame:
    """For each distinct non-NULL key: its best choice scoring at least ``cutoff``.

    Output: (key, match, score); match and score are NULL without a qualifying choice.
    Ties go to the choice with the lowest ``rank_col``. Keys with an exact hit skip the
    scorer, since only identical strings reach 100.
    """
    k = keys.select(F.col(key_col).alias("key")).where(F.col("key").isNotNull()).distinct().transform(materialize)
    c = (
        choices.select(F.col(choice_col).alias("choice"), F.col(rank_col).alias("rank"))
        .where(F.col("choice").isNotNull())
        .groupBy("choice")
        .agg(F.min("rank").alias("rank"))
        .transform(materialize)
    )
    exact = (
        k.join(c, k.key == c.choice)
        .where(F.length("key") > 0)
        .select("key", F.col("choice").alias("match"), F.lit(100.0).alias("score"))
    )
    pending = k.join(exact.select("key"), "key", "left_anti")
    pairs = similarity_join(pending, "key", c, "choice", cutoff).select(
        F.col("left").alias("key"), F.col("right").alias("choice"), "score"
    )
    ranked = pairs.join(c, "choice")
    best = ranked.groupBy("key").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("rank"), F.col("choice"))).alias("b")
    )
    fuzzy = best.select("key", F.col("b.choice").alias("match"), (-F.col("b.neg")).alias("score"))
    found = exact.unionByName(fuzzy)
    return k.join(found, "key", "left")
