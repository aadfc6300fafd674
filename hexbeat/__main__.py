from hexbeat.cli import main

main()
