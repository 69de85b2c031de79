"""Raw files for a minimal landing directory. All customers and policies are synthetic."""

_EAST_FOLDER = "Insurance_details_US_East_day"
_HEADER = (
    "Customer ID,Customer Name,Policy_Id,Policy_Type,Premium_Amt,Total_Policy_Amt,Policy_End_Dt,"
    "Next_Premium_Dt,Actual_Premium_Paid_Dt,State or Province,City,Postal Code\r\n"
)
_SAMPLE_CSV_ROW = '1,ann o\'neil,P1,Life,"1,200",100000,6/30/2025,1/1/2024,1/31/2024,State,City,01234\r\n'

RAW_FILES = {
    f"{_EAST_FOLDER}/office_day1.csv": _HEADER
    + _SAMPLE_CSV_ROW
    + _SAMPLE_CSV_ROW.replace("ann", " ANN"),
    f"{_EAST_FOLDER}/office_day2.csv": _HEADER + _SAMPLE_CSV_ROW,
    "misc/agency.csv": (
        "Cust ID,Customer First Name,Customer Last Name,PolicyId,Premium Amount,"
        "Total Policy Amount,Policy End,Region,State,City,ZIP\n"
        "2,Bo,Ray,P2,$50,7000,2030-06-30,west,State,City,9\n"
        ",Cy\n"
    ),
    "misc/empty.csv": "",
    "misc/torn.csv": 'Cust ID\n"3',
    "misc/readme.txt": "not a feed",
}
