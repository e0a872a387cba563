from destirank.cli import main

main()
