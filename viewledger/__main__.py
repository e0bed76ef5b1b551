from viewledger.cli import main

main()
