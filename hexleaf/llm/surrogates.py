"""Pseudonymize PII with surrogates: synthetic values of the same type, script, gender and format.

An entity is a value with its formatting removed, so `(212) 555-0187` and `+1 212.555.0187` are the same entity and get
the same surrogate in every document, each in its original format. A word detected as part of a person's name anywhere
is replaced throughout the corpus, so `Mary Okafor` and a standalone `Okafor` stay consistent. The exception is a name
used mostly as a common word, such as `Brown`, which is kept in documents that do not name such a person. Surrogates are
generated with a keyed hash. A candidate is regenerated if it collides with a real value of the same type in the corpus
or with another entity's surrogate.

The implementation uses only built-in SQL functions. Only mentions are shuffled; texts are rewritten map-side.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import (
    array_literal,
    derive_columns,
    derive_columns_with_barrier,
    literal,
    to_aliased_columns,
)
from hexleaf.llm import entities
from hexleaf.llm.groups import salted_join, broadcast_if_small, quoted
from hexleaf.scratch import Stage, stage_as_parquet, staging

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, length: int>>"

_ROW_KEY_EXPRESSIONS = {
    "row_id": "coalesce(bigint({0}doc_id), 0)",
    "text_hash": "xxhash64({0}text)",
}
_KINDS_WITH_SEPARATORS = "('phone', 'card', 'ssn', 'iban')"
_CANDIDATES_PER_ATTEMPT = 3
# Short formats can run out of unused values. After this many attempts, each retry adds one character to the surrogate.
_FORMAT_PRESERVING_ATTEMPTS = 3
_MAX_ATTEMPTS = 32


def replace_personal_data(
    docs: DataFrame, secret: str, spans: str | None = None
) -> DataFrame:
    """Replace PII in the `text` column with surrogates, preserving all rows and columns of `docs`.

    Covers email and IP addresses, phone, card, social security and bank account numbers, access keys, and names that
    have a title or start with a known given name. Country codes, top-level domains, key prefixes, initials and a card's
    first digit are preserved, and cards and accounts get valid check digits. A given name is replaced by one of the
    same gender that is absent from the corpus, falling back to a synthetic name with that gender's suffix. The output
    is deterministic for a given `secret` and corpus. The secret appears in the query plan, so treat Spark logs as
    equally sensitive.

    If `spans` is set, a column of that name lists the kind, start (zero-based character offset) and length of each
    surrogate in the output text. Null and PII-free texts are unchanged and have no spans. Duplicate rows and rows with
    null IDs are also rewritten.
    """
    with staging(docs.sparkSession) as stage:
        names = stage(find_names(docs))
        mentions = stage(
            find_mentions(
                docs,
                (
                    None
                    if names.isEmpty()
                    else stage(_collect_names_by_text(docs, names, stage))
                ),
            )
        )
        surrogate_lookup = assign_surrogates(mentions, names, secret, stage)
        surrogate_lookup = surrogate_lookup.selectExpr(
            "struct(kind, identity) AS entity", "surrogate"
        )
        keyed_mentions = derive_columns(mentions, entity="struct(kind, identity)")
        replacements = stage_as_parquet(
            _collect_replacements(
                salted_join(
                    keyed_mentions, surrogate_lookup, "entity", "row_id, ordinal"
                )
            )
        )

    keyed_docs = docs.selectExpr("struct(*) AS doc")
    keyed_docs = derive_columns(
        keyed_docs,
        **{name: sql.format("doc.") for name, sql in _ROW_KEY_EXPRESSIONS.items()},
    )
    gaps_sql = f"split(doc.text, {_mention_pattern_sql()}, -1)"
    rewritten_sql = f"array_join(zip_with({gaps_sql}, replacements, (gap, next) -> concat(gap, coalesce(next, ''))), '')"
    output_columns = {name: f"doc.{quoted(name)}" for name in docs.columns}
    output_columns["text"] = f"if(replacements IS NULL, doc.text, {rewritten_sql})"
    if spans:
        output_columns[spans] = f"coalesce(spans, CAST(array() AS {SPANS_SCHEMA}))"
    joined = keyed_docs.join(
        broadcast_if_small(replacements), list(_ROW_KEY_EXPRESSIONS), "left"
    )
    return joined.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in output_columns.items())
    )


def find_names(docs: DataFrame) -> DataFrame:
    """Extract each `word` of the person names in a text, with the title's `gender` on the first of multiple words."""
    title_pattern = entities.title_pattern()
    gender_cases = (
        f"WHEN person RLIKE {literal(f'(?:^| ){gender_titles}[. ]|(?=[一-鿿]){gender_titles}$')} THEN '{gender}'"
        for gender in ("female", "male")
        for gender_titles in [entities.title_pattern(gender)]
    )
    person_sql = f"explode_outer(array_distinct(regexp_extract_all(text, {literal(entities.person_pattern())}, 0)))"
    person_names = derive_columns(
        _with_row_key(docs)
        .selectExpr(*_ROW_KEY_EXPRESSIONS, f"{person_sql} AS person")
        .filter("person IS NOT NULL"),
        _name=f"regexp_replace(person, {literal(f'^(?:{title_pattern}[.]? )+|(?=[一-鿿]){title_pattern}$')}, '')",
        words="filter(split(_name, ' '), word -> NOT endswith(word, '.'))",
        gender=f"CASE WHEN size(words) = 1 AND person NOT RLIKE '[一-鿿]' THEN NULL {' '.join(gender_cases)} END",
    )
    words = person_names.selectExpr(
        *_ROW_KEY_EXPRESSIONS, "gender", "posexplode(words) AS (place, word)"
    )
    return words.selectExpr(
        *_ROW_KEY_EXPRESSIONS, "word", "if(place = 0, gender, NULL) AS gender"
    )


def find_mentions(docs: DataFrame, names_by_text: DataFrame | None = None) -> DataFrame:
    """Return one row per PII mention, with its `ordinal` in the text, preceding `gap` length, kind and parsed parts.

    Texts are keyed by row_id and text_hash. The first mention of each text also carries its `names` from
    `names_by_text`, which must be a staged table.
    """
    if names_by_text is None:
        texts = derive_columns(_with_row_key(docs), names="''")
    else:
        texts = (
            _with_row_key(docs)
            .join(broadcast_if_small(names_by_text), list(_ROW_KEY_EXPRESSIONS), "left")
            .fillna("", "names")
        )
    matched_texts = derive_columns_with_barrier(
        texts, found=f"regexp_extract_all(text, {_mention_pattern_sql()}, 0)"
    ).filter("size(found) > 0")
    gap_lengths_sql = f"slice(transform(split(text, {_mention_pattern_sql()}, -1), gap -> length(gap)), 1, size(found))"
    mentions = derive_columns(matched_texts, gaps=gap_lengths_sql).selectExpr(
        *_ROW_KEY_EXPRESSIONS,
        "names",
        "posexplode(arrays_zip(found, gaps)) AS (ordinal, mention)",
    )
    mentions = derive_columns_with_barrier(
        mentions, parts=_mention_parts_sql("mention.found")
    ).selectExpr(
        *_ROW_KEY_EXPRESSIONS,
        "ordinal",
        "mention.gaps AS gap",
        "if(ordinal = 0, names, NULL) AS names",
        "parts.*",
    )
    alphanumeric_sql = "regexp_replace(value, '[^A-Za-z0-9]', '')"
    return derive_columns(
        mentions,
        identity=f"lower(if(kind IN {_KINDS_WITH_SEPARATORS}, {alphanumeric_sql}, value))",
    )


def assign_surrogates(
    mentions: DataFrame, names: DataFrame, secret: str, stage: Stage
) -> DataFrame:
    """Assign a unique surrogate to each entity (kind, identity), retrying those whose candidates all collided."""
    genders = names.groupBy(
        *to_aliased_columns(kind="'name'", identity="lower(word)")
    ).agg(*to_aliased_columns(gender="min(gender)"))
    pending = stage(
        mentions.select("kind", "identity")
        .distinct()
        .join(genders, ["kind", "identity"], "left")
    )
    given_names_sql = array_literal(
        name.lower()
        for given_names in entities.GIVEN_NAMES.values()
        for name in given_names
    )
    assigned_dfs = []
    used_values = pending.selectExpr("kind", "identity AS surrogate")
    for attempt in count():
        if attempt == _MAX_ATTEMPTS:
            raise ValueError(
                "the corpus leaves too few unused values for distinct surrogates"
            )
        candidates = _generate_candidates(pending, secret, attempt).filter(
            f"kind != 'name' OR NOT array_contains({given_names_sql}, surrogate)"
        )
        candidates = candidates.join(used_values, ["kind", "surrogate"], "left_anti")
        unique_candidates = candidates.groupBy("kind", "surrogate").agg(
            *to_aliased_columns(winner="min(struct(draw, identity))")
        )
        unique_candidates = unique_candidates.select(
            "kind", "surrogate", "winner.*"
        ).groupBy("kind", "identity")
        attempt_result = pending.join(
            unique_candidates.agg(
                *to_aliased_columns(surrogate="min_by(surrogate, draw)")
            ),
            ["kind", "identity"],
            "left",
        )
        attempt_result = stage(attempt_result)
        assigned_dfs.append(attempt_result.filter("surrogate IS NOT NULL"))
        used_values = used_values.union(assigned_dfs[-1].select("kind", "surrogate"))
        pending = attempt_result.filter("surrogate IS NULL").drop("surrogate")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)


def _mention_pattern_sql() -> str:
    """Build SQL for a per-row regex that matches all identifiers and the words in the row's `names`."""
    identifier_pattern = entities.identifier_pattern()
    prefix = f"{identifier_pattern}|{entities.NAME_START}(?:"
    suffix = f"){entities.NAME_END}"
    return f"if(names = '', {literal(identifier_pattern)}, concat({literal(prefix)}, names, {literal(suffix)}))"


def _mention_parts_sql(mention_sql: str) -> str:
    """Build SQL that parses a mention into a struct of kind, lead, value and tail."""
    given_names_sql = ", ".join(
        literal(name.lower())
        for names in entities.GIVEN_NAMES.values()
        for name in names
    )
    value_only_fields = f"'' AS lead, {mention_sql} AS value, '' AS tail"
    cases = [
        f"WHEN lower({mention_sql}) IN ({given_names_sql}) THEN struct('given_name' AS kind, {value_only_fields})"
    ]
    for entity_type in (*entities.IDENTIFIER_TYPES, entities.NAME_TYPE):
        pattern = literal(
            f"^({entity_type.lead})({entity_type.value})({entity_type.tail})$"
        )
        fields = (
            f"regexp_extract({mention_sql}, {pattern}, {group}) AS {field}"
            for group, field in enumerate(("lead", "value", "tail"), start=1)
        )
        cases.append(
            f"WHEN {mention_sql} RLIKE {pattern} THEN struct('{entity_type.name}' AS kind, {', '.join(fields)})"
        )
    return f"CASE {' '.join(cases)} END"


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "text",
        *(f"{sql.format('')} AS {name}" for name, sql in _ROW_KEY_EXPRESSIONS.items()),
    )


def _collect_names_by_text(
    docs: DataFrame, names: DataFrame, stage: Stage
) -> DataFrame:
    """Build a regex alternation per text of the names it contains, whether detected in that text or in another."""
    extract_exprs = (
        f"regexp_extract_all(text, {literal(pattern)}, 1)"
        for pattern in entities.candidate_patterns()
    )
    words = _with_row_key(docs).selectExpr(
        *_ROW_KEY_EXPRESSIONS,
        f"explode_outer(array_distinct(concat({', '.join(extract_exprs)}))) AS word",
    )
    known_names = broadcast_if_small(
        stage(names.selectExpr("lower(word) AS identity").distinct())
    )
    words = derive_columns(
        words,
        identity="lower(word)",
        is_everyday="word = identity AND word != upper(word)",
    )
    words = stage(words.join(known_names, "identity", "left_semi"))
    word_usage = words.groupBy("identity").agg(
        *to_aliased_columns(is_name="2 * count_if(is_everyday) < count(*)")
    )
    propagated_names = words.filter("NOT is_everyday").join(
        word_usage.filter("is_name"), "identity", "left_semi"
    )
    grouped_by_text = (
        propagated_names.select(*_ROW_KEY_EXPRESSIONS, "word")
        .union(names.drop("gender"))
        .groupBy(*_ROW_KEY_EXPRESSIONS)
    )
    return grouped_by_text.agg(
        *to_aliased_columns(
            names="array_join(sort_array(collect_set(word), false), '|')"
        )
    )


def _given_name_sql(is_listed: bool) -> str:
    """Build SQL for a given name with the script and gender of `identity`: listed if `is_listed`, else synthetic."""
    cases = []
    for (script, gender), names in entities.GIVEN_NAMES.items():
        name_pool = array_literal(name.lower() for name in names)
        listed_name = f"{name_pool}[int(pmod(xxhash64(seed), {len(names)}))]"
        synthetic_name = _replace_suffix_sql(
            entities.GIVEN_NAME_SUFFIXES[script][gender]
        )
        cases.append(
            f"WHEN array_contains({name_pool}, identity) THEN {listed_name if is_listed else synthetic_name}"
        )
    return f"CASE {' '.join(cases)} END"


def _synthetic_name_sql() -> str:
    """Build SQL for a synthetic name, with a gender-specific suffix if `gender` is known."""
    cases = (
        rf"WHEN gender = '{gender}' AND identity RLIKE '\\p{{Is{script}}}' THEN {_replace_suffix_sql(suffix)}"
        for script, suffixes in entities.GIVEN_NAME_SUFFIXES.items()
        for gender, suffix in suffixes.items()
    )
    return f"CASE {' '.join(cases)} ELSE random END"


def _replace_suffix_sql(suffix: str) -> str:
    return f"concat(left(random, length(random) - {len(suffix)}), '{suffix}')"


def _iban_sql() -> str:
    """Build SQL for an IBAN with the country code of `identity` and valid mod-97 check digits."""
    country_code = "left(identity, 2)"
    bban = "substr(random, 5)"
    digits = f"transform(split(concat({bban}, {country_code}, '00'), ''), c -> int(conv(c, 36, 10)))"
    remainder = f"aggregate({digits}, 0, (rest, digit) -> (rest * if(digit < 10, 10, 100) + digit) % 97)"
    return f"concat({country_code}, lpad(string(98 - {remainder}), 2, '0'), {bban})"


def _generate_candidates(pending: DataFrame, secret: str, attempt: int) -> DataFrame:
    """Generate numbered candidate surrogates for each entity, returning kind, identity, draw and surrogate."""
    extra_chars = max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)
    start_index = attempt * _CANDIDATES_PER_ATTEMPT
    secret_sql = literal(secret)
    candidates = derive_columns_with_barrier(
        derive_columns(
            pending,
            draw=f"explode(sequence({start_index}, {start_index + _CANDIDATES_PER_ATTEMPT - 1}))",
        ),
        seed=f"sha2(concat({secret_sql}, sha2(concat_ws(' ', {secret_sql}, kind, draw, identity), 256)), 256)",
        template=f"concat(repeat(left(identity, 1), {extra_chars}), identity)",
        is_hex="kind = 'ipv6' OR kind = 'secret' AND identity RLIKE '^[0-9a-f-]+$'",
    )
    candidates = derive_columns_with_barrier(
        candidates,
        random=f"array_join(transform(split(template, ''), (c, i) -> {_surrogate_char_sql()}), '')",
    )
    card_payload = "concat(left(identity, 1), substr(random, 2, length(random) - 2))"
    surrogate_sql = f"""CASE kind WHEN 'ip' THEN {_ipv4_address_sql(keeps_widths=extra_chars == 0)}
                              WHEN 'card' THEN concat({card_payload}, {_luhn_check_digit_sql(card_payload)})
                              WHEN 'iban' THEN {_iban_sql()}
                              WHEN 'given_name' THEN {_given_name_sql(is_listed=attempt == 0)}
                              WHEN 'name' THEN {_synthetic_name_sql()}
                              ELSE random END"""
    return derive_columns_with_barrier(candidates, surrogate=surrogate_sql).select(
        "kind", "identity", "draw", "surrogate"
    )


def _surrogate_char_sql() -> str:
    """Build SQL that replaces character `c` at index `i`. Consonants and vowels alternate in names and addresses."""

    def random_char_sql(alphabet: str) -> str:
        return f"substr('{alphabet}', int(pmod(xxhash64(seed, i), {len(alphabet)})) + 1, 1)"

    script_cases = " ".join(
        f"WHEN c RLIKE {literal(script)} THEN if(i % 2 = 0, {random_char_sql(consonants)}, {random_char_sql(vowels)})"
        for script, consonants, vowels in entities.SCRIPTS
    )
    return rf"""CASE WHEN c RLIKE '\\p{{N}}' THEN {random_char_sql("0123456789")}
                     WHEN NOT c RLIKE '\\p{{L}}' THEN c
                     WHEN is_hex THEN {random_char_sql("abcdef")}
                     WHEN kind IN ('secret', 'iban') THEN {random_char_sql("abcdefghijklmnopqrstuvwxyz")}
                     {script_cases} END"""


def _ipv4_address_sql(keeps_widths: bool) -> str:
    """Build SQL for an IPv4 address, preserving the digit count of each octet if `keeps_widths` is true."""
    lower_bounds, range_sizes = (
        ("array(1, 10, 100)", "array(9, 90, 155)")
        if keeps_widths
        else ("array(1)", "array(254)")
    )
    width_index = "length(octet) - 1" if keeps_widths else "0"
    octet = f"string({lower_bounds}[{width_index}] + pmod(xxhash64(seed, i), {range_sizes}[{width_index}]))"
    return f"array_join(transform(split(identity, '[.]'), (octet, i) -> {octet}), '.')"


def _luhn_check_digit_sql(digits: str) -> str:
    """Build SQL for the Luhn check digit to append to `digits`."""
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)]"
    terms = f"transform(split(reverse({digits}), ''), (digit, i) -> if(i % 2 = 0, {doubled}, int(digit)))"
    return f"string(pmod(-aggregate({terms}, 0, (total, term) -> total + term), 10))"


def _collect_replacements(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions per text into `names`, ordered `replacements` and their `spans` in the output text."""
    position_sql = "length(regexp_replace(left(value, i + 1), '[^A-Za-z0-9]', ''))"
    formatted_sql = f"transform(split(value, ''), (c, i) -> if(c RLIKE '[A-Za-z0-9]', substr(surrogate, {position_sql}, 1), c))"
    formatted_sql = f"concat(array_join({formatted_sql}, ''), substr(surrogate, length(identity) + 1))"
    is_upper = "coalesce(old != lower(old), value = upper(value))"
    match_case_sql = f"zip_with(split(_laid_out, ''), split(value, ''), (new, old) -> if({is_upper}, upper(new), new))"
    rendered = derive_columns_with_barrier(
        mentions,
        _laid_out=f"if(kind IN {_KINDS_WITH_SEPARATORS}, {formatted_sql}, surrogate)",
        replacement=f"concat(lead, array_join({match_case_sql}, ''), tail)",
    )
    deduplicated = rendered.select(
        *_ROW_KEY_EXPRESSIONS, "ordinal", "gap", "names", "kind", "replacement"
    ).distinct()
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(_ROW_KEY_EXPRESSIONS)} ORDER BY ordinal)"
    )
    with_spans = derive_columns(deduplicated, length="length(replacement)")
    with_spans = derive_columns(
        with_spans,
        span=f"struct(kind, sum(gap + length) {cumulative_window} - length AS start, length)",
    )
    aggregations = to_aliased_columns(
        names="max(names)",
        edits="sort_array(collect_list(struct(ordinal, replacement, span)))",
    )
    edits_by_text = with_spans.groupBy(*_ROW_KEY_EXPRESSIONS).agg(*aggregations)
    return edits_by_text.selectExpr(
        *_ROW_KEY_EXPRESSIONS,
        "names",
        "edits.replacement AS replacements",
        "edits.span AS spans",
    )
