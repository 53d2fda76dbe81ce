from chainsieve.commands import run_command
from chainsieve.llm.curation import (
    audit_sources,
    draw_like_target,
    draw_with_model,
    filter_quality,
)

COMMANDS = (filter_quality, draw_like_target, draw_with_model, audit_sources)

run_command("chainsieve.llm", "Curation of text corpora", COMMANDS)
