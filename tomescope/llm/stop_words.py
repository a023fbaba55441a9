"""Common stop words for English, German, French and Spanish."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auch auf das dem den der des die ein eine es für im ist mit nicht sich und von zu",
    "fr": "au avec dans de du en est et il la le les ne par pas pour que qui sur un une",
    "es": "al con del el las lo los no para por se su una y",
}

STOP_WORDS = tuple(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
