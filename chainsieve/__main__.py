from chainsieve.cli import main

main()
