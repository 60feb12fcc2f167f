"""Stop words: the most common function words in English, German, French and Spanish prose."""

_BY_LANGUAGE = {
    "en": "the be to of and a in that have it for not on with as at this by from is was are or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur ne il",
    "es": "de la que el en y a los del se las por un para con no una su al lo es",
}

STOP_WORDS = tuple(
    sorted({word for words in _BY_LANGUAGE.values() for word in words.split()})
)
