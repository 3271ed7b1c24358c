"""Stop words by language: common articles, pronouns, prepositions, conjunctions and auxiliary verbs."""

STOP_WORDS = {
    "de": (
        "aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im in ist "
        "mit nach nicht oder sich sie sind und von war wie wird zu"
    ).split(),
    "en": (
        "a an and are as at be but by for from has have he i in is it not of on or she that the they this to was "
        "we were which with you"
    ).split(),
    "es": "a al como con de del el en es la las lo los más no o para pero por que se son su sus un una y".split(),
    "fr": (
        "à au avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se "
        "sont sur un une"
    ).split(),
}
