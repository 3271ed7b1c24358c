"""Insight rules and Thai message templates for the weekly report."""

from dataclasses import asdict, dataclass

from daybook.functions.sql import quote
from daybook.limits import Limits

# Width of the intake range recommended by the water tip. The range starts at the water threshold.
WATER_RANGE_ML = 400


@dataclass(frozen=True)
class Rule:
    """A rule that fires when a report window metric meets a threshold condition."""

    name: str
    section: str
    figure: str
    comparison: str
    limit: str

    def holds_at(self, threshold: str) -> str:
        """Return the rule's SQL predicate for the given threshold."""
        return f"({self.figure} {self.comparison} {threshold})"

    def holds(self, limits: Limits) -> str:
        """Return the rule's SQL predicate for its configured threshold."""
        return self.holds_at(limits.sql(self.limit))

    def message(self, limits: Limits) -> str:
        """Return a SQL expression for the rule's message, formatted with the shared thresholds."""
        water_range_l = {
            "from_l": limits.water_ml / 1000,
            "to_l": (limits.water_ml + WATER_RANGE_ML) / 1000,
        }
        literals = (
            quote(fragment.format(**asdict(limits), **water_range_l))
            for fragment in MESSAGES[self.name].split("{figure}")
        )
        return f" || string({self.figure}) || ".join(literals)


RULES = (
    Rule("highlight_streak", "highlight", "max_streak", ">=", "streak_days"),
    Rule("highlight_sleep", "highlight", "mean_sleep", ">=", "sleep_hours"),
    Rule("highlight_low_caffeine", "highlight", "mean_coffee", "<=", "coffee_cups"),
    Rule("warn_short_sleep", "warning", "short_sleep_pairs", ">=", "short_sleep_pairs"),
    Rule("warn_low_activity", "warning", "low_step_days", ">=", "low_step_days"),
    Rule(
        "warn_caffeine_spike", "warning", "coffee_spike_days", ">=", "coffee_spike_days"
    ),
    Rule("warn_low_water", "warning", "low_water_days", ">=", "low_water_days"),
    Rule("tip_sleep", "tip", "latest_deficit", ">", "sleep_deficit_hours"),
    Rule("tip_steps", "tip", "mean_steps", "<", "steps"),
    Rule("tip_exercise", "tip", "total_exercise", "<", "weekly_exercise_min"),
    Rule("tip_water", "tip", "mean_water", "<", "water_ml"),
)
RULE_NAMES = tuple(rule.name for rule in RULES)
WARNING_NAMES = tuple(rule.name for rule in RULES if rule.section == "warning")

# Report text: one message template per rule, a prefix per section, and a fallback for when no rule fires.
MESSAGES = {
    "highlight_streak": "ออกกำลังกายสตรีค {figure} วัน 🎉",
    "highlight_sleep": "ค่าเฉลี่ยการนอน ≥ {sleep_hours:g} ชม. ดีต่อการฟื้นตัว",
    "highlight_low_caffeine": "คาเฟอีนเฉลี่ยต่ำ (≤{coffee_cups:g} แก้ว/วัน)",
    "warn_short_sleep": "นอนน้อยกว่า {short_sleep_hours:g} ชม. 2 วันติด",
    "warn_low_activity": "กิจกรรมต่ำกว่าค่าเฉลี่ยหลายวัน",
    "warn_caffeine_spike": "คาเฟอีนสูงกว่าปกติบางวัน",
    "warn_low_water": "ดื่มน้ำน้อย (<{low_water_ml:g} ml) หลายวัน",
    "tip_sleep": "เพิ่มเวลานอนให้เฉลี่ย ≥ {sleep_hours:g} ชม./คืน",
    "tip_steps": "ตั้งเป้าเดิน ≥ {steps:,g} ก้าว/วัน",
    "tip_exercise": "สะสมออกกำลังกาย ≥ {weekly_exercise_min:g} นาที/สัปดาห์",
    "tip_water": "ดื่มน้ำให้ถึง ~{from_l:g}–{to_l:g} ลิตร/วัน",
}
SECTION_PREFIXES = {
    "highlight": "✅ จุดเด่น: ",
    "warning": "⚠️ ควรระวัง: ",
    "tip": "🎯 แนะนำถัดไป: ",
}
MESSAGE_SEPARATOR = " · "
EMPTY_REPORT_MESSAGE = "ยังไม่มี insight เด่นชัดในสัปดาห์นี้"


def report_text_sql(limits: Limits) -> str:
    """Return SQL that renders a report from a row of window metrics, one line per non-empty section."""
    lines = []
    for section, prefix in SECTION_PREFIXES.items():
        rules = [rule for rule in RULES if rule.section == section]
        any_fired = " OR ".join(rule.holds(limits) for rule in rules)
        messages = ", ".join(
            f"if({rule.holds(limits)}, {rule.message(limits)}, NULL)" for rule in rules
        )
        lines.append(
            f"if({any_fired}, {quote(prefix)} || concat_ws({quote(MESSAGE_SEPARATOR)}, {messages}), NULL)"
        )
    return f"coalesce(nullif(concat_ws(chr(10), {', '.join(lines)}), ''), {quote(EMPTY_REPORT_MESSAGE)})"
