"""PII entity definitions: patterns for identifiers and person names, in Java regex syntax."""

from typing import NamedTuple


class EntityType(NamedTuple):
    """A PII entity type, matched as `lead` + `value` + `tail`. Only `value` is identifying and gets replaced."""

    name: str
    value: str
    lead: str = ""
    tail: str = ""


# Common given names, by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Angela Anna Barbara Betty Camille Carmen Charlotte Claire Deborah Donna Dorothy
        Elena Elizabeth Emily Emma Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa
        Lucía Margaret Maria Marie Mary María Melissa Michelle Nancy Olivia Patricia Priya Rachel Rebecca Sabine Sandra
        Sarah Sophie Stephanie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Donald Edward Eric
        François George Hans Jacob Jacques James Jason Javier Jeffrey John Joseph Joshua José Juan Jürgen Kenneth Kevin
        Klaus Luis Matthew Michael Miguel Mohammed Pablo Paul Peter Pierre Rahul Richard Robert Ronald Ryan Stefan
        Steven Thomas Timothy William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ("arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("arabic", "male"): "أحمد إبراهيم حسين خالد محمد مصطفى يوسف".split(),
}

# Suffixes for synthetic given names, by script and gender.
GIVEN_NAME_SUFFIXES = {
    "latin": {"female": "a", "male": "o"},
    "cyrillic": {"female": "а", "male": "н"},
    "greek": {"female": "α", "male": "ος"},
    "arabic": {"female": "ة", "male": "د"},
    "han": {"female": "芳", "male": "刚"},
}

# Honorifics, by the gender they indicate. Chinese honorifics follow the name.
TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta г-жа κα السيدة الدكتورة 女士 小姐".split(),
    "male": "Herr Monsieur Mr Señor Sr г-н κ السيد الدكتور 先生".split(),
    None: "Dr Prof 教授 医生".split(),
}

# The most common Chinese family names.
_HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑"
# Words more likely to start a sentence than a name. Excluding them avoids false positives such as "Elm Dr. The house".
_SENTENCE_STARTERS = "After An And But He How If In It On Our She That The Then There They This We What When You".split()

# Lowercase replacement alphabets per script, as (pattern of the characters to replace, consonants, vowels).
SCRIPTS = (
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх", "аеиоу"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ", "αειου"),
    (r"\p{IsArabic}", "بتجحدرزسشعفقكلمن", "اوي"),
    (r"\p{IsHebrew}", "בגדזחטלסקרשת", "אהוי"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमरलवस", "कनमरल"),
    (r"\p{IsHan}", "伟刚勇华国平建强文明杰林", "丽佳兰婷慧敏玉芳英静"),
    (r"\p{IsHiragana}", "かきさしたちなはまみ", "あいうえお"),
    (r"\p{IsKatakana}", "カキサシタチナハマミ", "アイウエオ"),
    (r"\p{IsHangul}", "경민상성수재정준지현", "아연영우은"),
    (r"\p{L}", "bcdfghjklmnprstvwz", "aeiou"),
)

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
# Chinese is written without spaces, so a name can start and end anywhere.
NAME_START = r"(?<![\p{L}\p{N}&&[^一-鿿]])"
NAME_END = r"(?![\p{L}\p{N}&&[^一-鿿]])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_KEY_NAME = (
    r"(?i:(?:api|access|secret|private)[_-]?key|token|secret|passw(?:or)?d)"
)
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_REFERENCE_PREFIX = (
    r"(?i:order|invoice|tracking|serial)(?i: number| no[.]?| id)?[ :#]{1,3}"
)
_UPPERCASE_WORD = r"\p{Lu}{2,30}+"
_ARABIC_WORD = r"\p{IsArabic}{2,30}+"
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30}){0,2}"

# In priority order: if several types match at the same position, the first takes precedence.
IDENTIFIER_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}",
        tail=r"\p{L}{2,24}",
    ),
    EntityType(
        "secret",
        r"(?=[\w+/-]{0,64}\d)[\w+/-]{8,}+",
        lead=_SECRET_KEY_NAME + r"""["']? {0,3}[:=] {0,3}["']?""",
    ),
    EntityType(
        "secret", r"[A-Za-z0-9][\w-]{15,}+", lead=r"AKIA|gh[opsu]_|sk_live_|xox[abp]-"
    ),
    EntityType("ip", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    EntityType(
        "ipv6",
        rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}}){WORD_END}",
    ),
    EntityType(
        "card",
        rf"(?=\d{{4}})(?<!\d\.|{_REFERENCE_PREFIX})"
        r"(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    ),
    EntityType("ssn", r"\d{3}-\d{2}-\d{4}(?!\d)"),
    EntityType(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
        lead=r"(?:\+?1[ .-]?)?",
    ),
    EntityType(
        "phone", r"(?:[ .-]?\(?\d\)?){6,11}\d(?!\d)", lead=r"\+(?:[17]|[2-689]\d)"
    ),
    EntityType(
        "iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + WORD_END
    ),
)

# `tail` matches gendered surname suffixes, so that all forms of a family name map to the same surrogate stem.
NAME_TYPE = EntityType(
    "name",
    r"\p{L}.+?",
    tail=r"(?iu:[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|[ηα]ς|sk[ia]|ová|son|dóttir)?",
)


def identifier_pattern() -> str:
    alternatives = "|".join(
        f"(?:{entity.lead})(?:{entity.value})(?:{entity.tail})"
        for entity in IDENTIFIER_TYPES
    )
    return f"{WORD_START}(?:{alternatives})"


def person_pattern() -> str:
    """Return a regex that matches a person name, including its titles.

    A name is any number of words after a title, or at least two words starting with a known given name. Arabic has
    no capitalization to mark the end of a name, so up to two words are matched.
    """
    given_names = "|".join(name for names in GIVEN_NAMES.values() for name in names)
    title_prefix = rf"(?:{title_pattern()}\.? ){{1,3}}"
    given_name_lookahead = (
        rf"(?=\p{{L}}++ [\p{{Lu}}\p{{IsArabic}}])(?=(?iu:{given_names}) )"
    )
    word = rf"(?!(?:{'|'.join(_SENTENCE_STARTERS)}|{title_pattern()}){WORD_END}){_NAME_WORD}{WORD_END}"
    name_patterns = (
        rf"(?:{title_prefix}|{given_name_lookahead}(?={word}(?: \p{{Lu}}\.)* {word}))(?:\p{{Lu}}\. )*{word}(?:(?: \p{{Lu}}\.)* {word})*+",
        rf"(?:{title_prefix}|{given_name_lookahead}(?={_UPPERCASE_WORD} {_UPPERCASE_WORD})){_UPPERCASE_WORD}(?: {_UPPERCASE_WORD})?{WORD_END}",
        rf"(?:{title_prefix}|{given_name_lookahead}){_ARABIC_WORD}(?: {_ARABIC_WORD})?",
    )
    han_pattern = rf"[{_HAN_SURNAMES}]\p{{IsHan}}{{1,2}}?{title_pattern()}"
    return rf"(?=[^\x00-@\[-\x7F])(?:{WORD_START}(?=[\p{{L}}-]++\.? [^a-z])(?:{'|'.join(name_patterns)})|{han_pattern})"


def title_pattern(*genders: str | None) -> str:
    """Return a regex that matches the titles of the given genders, or all titles if none are given."""
    return f"(?:{'|'.join(title for gender in genders or TITLES for title in TITLES[gender])})"


def candidate_patterns() -> list[str]:
    """Return regexes whose group 1 captures a candidate name, or a lowercase use that marks it as a common word."""
    word_pattern = rf"{WORD_START}({_NAME_WORD}|{_UPPERCASE_WORD}|{_ARABIC_WORD}|(?<= )\p{{Ll}}++(?= )){WORD_END}"
    return [
        word_pattern,
        *(rf"(?=([{_HAN_SURNAMES}]\p{{IsHan}}{{{length}}}))" for length in (1, 2)),
    ]
