"""Generate synthetic labelled sentences from templates, to train a PII detector when no annotated data is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct

from gradloom.llm.pii_candidates import passes_luhn, passes_mod_97

# Placeholders: # is a digit, ~ a hex digit, * a letter, ? a Luhn check digit and !! the IBAN check digits.
# Each kind maps to its context keywords and its formats. The last entry holds hard negatives that resemble PII.
_FORMATS = {
    "email": (
        "Email:|contact|mail me at|write to",
        "*****@****.com|**é*.##@****.***.org|***ü*@*****.de|**** [at] ***** [dot] com|****(at)****.net"
        "|***.**** at ***** dot org|**** at ******[dot]com|***** at **** (dot) net",
    ),
    "ip": (
        "IP|from host|ip address|seen at",
        "1##.##.#.##|1#[.]1##[.]#[.]##|#.1#.##[.]1##|2001:db8:~~~~:~~:~~~~:~~~:~~~~:~~~~|fe80::~~~~:~~~~:~~~:~~~~"
        "|2a0~:~~~~::~~",
    ),
    "card": (
        "card|Visa|card number|paid with",
        "4##############?|5### #### #### ###?|4###.####.####.###?|37## ###### ####?|34############?|4###########?",
    ),
    "phone": (
        "Tel.|phone:|call us|Fax|mobile|Telefon",
        "(2##) ###-####|4##-###-####|7##.###.####|1-8##-###-####|+1 (###) ###-####|+4# ### #######|0# ## ## ## ##"
        "|0### ### ####|0##/#######|004# ## ### ####|6## ### ###|9#########|5##-####",
    ),
    "ssn": (
        "SSN|ssn:|social security",
        "1##-##-####|4##-##-####|0##-##-####|5## ## ####|2########",
    ),
    "iban": (
        "IBAN|account|pay to",
        "DE!! #### #### #### #### ##|FR!!#######################|GB!! ABCD #### #### #### ##|NL!!ABCD##########",
    ),
    None: (
        "order|Invoice no.|ISBN|version|serial|ref|total|date|tracking id|item|$",
        "#######|########|#########|##########|###########|############|#############|##############|###############"
        "|################|##################|#### #### #### ####|20##-0#-1#|1#.0#.19##|0#/1#/20##|19##-20##"
        "|20##-0#-2# 1#|978-#-###-#####-#|#.#######|#####.##|##.######|# ### ###|## ### ###|## ## ## ##|# # # # # # #"
        "|###-####|###-#######-####|1#:3#:0#|#:#:#|1#.#.4##.##|3##.#.#.#|#.7##.##.#|#.#.#.9##|****@#.#.#|****@*****"
        "|AB##CDEF########|XY##############",
    ),
}

# Ordinary prose that resembles an obfuscated email address. Used for 10% of the negative examples.
_NON_EMAIL_AT_FORMATS = (
    "******* at *****.com|** at www.****.org|**** at ##.##|*** at ****.*****"
)

_FILLERS = "and then|see also|as it says,|the|this was|here:|und dann|pour le|y luego|"
_UNITS = "people|USD|bytes|%"


def generate_labelled_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of synthetic ``text``, half containing PII, with ``spans`` of kind, start and end."""
    pii_kinds = [kind for kind in _FORMATS if kind]
    templates = array(
        *(
            struct(
                lit(kind).alias("kind"),
                lit(keywords).alias("cues"),
                lit(formats).alias("formats"),
            )
            for kind, (keywords, formats) in _FORMATS.items()
        )
    )

    def random_int_sql(salt: object, upper_bound: object) -> str:
        return f"int(pmod(xxhash64({seed}, id, {salt}), {upper_bound}))"

    def random_choice_sql(salt: str, choices: str) -> str:
        options_sql = f"split({choices}, '[|]')"
        return f"{options_sql}[{random_int_sql(repr(salt), f'size({options_sql})')}]"

    alphabet_size_sql = (
        "CASE sign WHEN '#' THEN 10 WHEN '~' THEN 16 WHEN '*' THEN 26 END"
    )
    random_char_sql = f"lower(conv({random_int_sql('place', alphabet_size_sql)} + IF(sign = '*', 10, 0), 10, 36))"
    filled_format_sql = f"array_join(transform(split(format, ''), (sign, place) -> IF({alphabet_size_sql} IS NULL, sign, {random_char_sql})), '')"
    valid_card_sql = f"filter(transform(sequence(0, 9), n -> replace(draft, '?', string(n))), v -> {passes_luhn('v')})[0]"
    iban_candidates_sql = (
        "transform(sequence(2, 98), n -> replace(draft, '!!', lpad(string(n), 2, '0')))"
    )
    valid_iban_sql = f"filter({iban_candidates_sql}, v -> {passes_mod_97('v')})[0]"
    value_sql = f"CASE WHEN draft LIKE '%?' THEN {valid_card_sql} WHEN draft LIKE '%!!%' THEN {valid_iban_sql} ELSE draft END"
    template_index = expr(
        f"least({random_int_sql(-1, 2 * len(pii_kinds))}, {len(pii_kinds)}) + 1"
    )
    keyword_sql = random_choice_sql("cue", "cues")
    filler_sql = random_choice_sql("filler", repr(_FILLERS))
    unit_sql = random_choice_sql("unit", repr(_UNITS))
    non_email_format_sql = random_choice_sql("format", repr(_NON_EMAIL_AT_FORMATS))
    kind_format_sql = random_choice_sql("format", "formats")
    return (
        spark.range(n_examples)
        .select("id", inline(F.slice(templates, template_index, 1)))
        .selectExpr(
            "*",
            f"IF(kind IS NULL AND {random_int_sql(-4, 10)} = 0, {non_email_format_sql}, {kind_format_sql}) AS format",
        )
        .selectExpr("*", f"{filled_format_sql} AS draft")
        .selectExpr(
            "kind",
            f"{value_sql} AS value",
            f"{filler_sql} || ' ' || IF({random_int_sql(-2, 3)} > 0, {keyword_sql} || ' ', '') AS before",
            f"' ' || IF(kind IS NULL AND {random_int_sql(-3, 5)} = 0, {unit_sql}, {filler_sql}) AS after",
        )
        .selectExpr(
            "before || value || after AS text",
            "IF(kind IS NULL, array(), array(struct(length(before) AS start, length(before || value) AS end, kind)))"
            " AS spans",
        )
    )
