"""Entry point for ``python -m starword.llm``."""

from starword.llm.cli import main

if __name__ == "__main__":
    main()
