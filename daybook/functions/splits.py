"""Deterministic, hash-based fold assignment that is independent of partitioning and of other rows."""

SEED = 42
N_FOLDS = 4


def assign_fold(*columns: str, seed: int = SEED) -> str:
    """Return SQL that assigns a fold from 0 to 3 using the first hex digit of the MD5 of ``seed|column|...``."""
    key = ", ".join(f"string(`{column}`)" for column in columns)
    return f"int(int(conv(left(md5(concat_ws('|', '{seed:d}', {key})), 1), 16, 10)) div {16 // N_FOLDS})"


def assign_split(*columns: str, seed: int = SEED) -> str:
    """Return SQL that labels about a quarter of the rows ``test`` and the rest ``train``."""
    return f"if({assign_fold(*columns, seed=seed)} = 0, 'test', 'train')"
