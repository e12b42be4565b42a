"""Entry point for `python -m tapewright` and spark-submit."""

from tapewright.cli import main

if __name__ == "__main__":
    main()
