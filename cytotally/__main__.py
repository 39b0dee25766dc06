from cytotally.cli import main

main()
