"""License detection using prioritized signature rules."""

from tablewright.llm.licenses.rules import RULES, Rule
from tablewright.llm.licenses.scan import scan_licenses

__all__ = ["RULES", "Rule", "scan_licenses"]
