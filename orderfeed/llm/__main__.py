import sys

from orderfeed.cli import run_standalone
from orderfeed.llm.commands import build_parser

sys.exit(run_standalone(build_parser().parse_args()))
