"""Entry point of ``python -m barwright.llm``."""

from barwright.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
