"""Entry point for ``python -m tallycart.llm``."""

import sys

from tallycart.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
