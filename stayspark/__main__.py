"""Entry point for ``python -m stayspark`` and for ``spark-submit``."""

from stayspark.cli import main

if __name__ == "__main__":
    main()
