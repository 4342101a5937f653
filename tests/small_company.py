"""Synthetic input files for a company small enough to verify results manually."""

from pathlib import Path

FILES = {
    "hr/roster.csv": """\
First Name,Last Name,Email Address:,Title,Department
Ann,Abel," Ann@Example.com ",Analyst,Finance
Bob,Baker,bob@example.com,Engineer,Platform
Cy,Cole,cy@example.com,Intern,Platform
Di,Dunn,di@home.test,Manager,Sales
Ed,Eng,ed@example.com,Analyst,Finance
Flo,Fox,flo@home.test,Analyst,Sales
Gus,Gray,gus@example.com,Manager,Support
Hal,Hart,,Clerk,Support
Zoë,O’Neil,zoe@example.com,Analyst,Finance
""",
    "accounts/export.csv": """\
Directory export
SamAccountName,GivenName,sn,EmailAddress,Title,MemberOf,\
LastLogonDate,PasswordLastSet,PasswordNeverExpires,PasswordNotRequired
aabel,Ann,Abel,ann@example.com,"Analyst ","Staff, VPN",\
2024-01-31 09:00:00,2024-01-01 09:00:00,False,False
bbaker,Bob,Baker,bob@example.com,Principal Engineer,"staff,Finance",\
2023-12-17 23:59:59,2023-06-20 23:59:59,True,False
ccole,Cy,Cole,cy@example.com,Intern,staff,2024-01-30 09:00:00,2024-01-15 09:00:00,False,True
ddunn,Di,Dunn,di@example.com,Director,"staff,finance",\
2023-10-01 09:00:00,2023-12-01 09:00:00,False,False
ffox,Flo,Fox,Flo.Fox@example.com,Analyst,staff,2023-09-01 09:00:00,2023-12-01 09:00:00,False,False
ggray,Gus,Gray,gus@example.com,Manager,staff,,2022-01-01 09:00:00,True,True
zoneil,Zoë,O’Neil,zoe@example.com,Analyst,,2023-12-18 00:00:00,2023-06-21 00:00:00,False,False
a-aabel,Ann,Abel,,,admins,,,False,False
a-gone,Old,Admin,old.admin@example.com,,admins,,,False,False
a-backup,Svc,Backup,,,admins,,,True,False
SVC-mail,,,mail@example.com,,,,,True,True
kvendor,Kim,Vendor,kim@vendor.test,Consultant,vendors,,,False,False
lleft,Lee,Left,lee@example.com,Analyst,staff,,,False,False
maria-r,Maria,Ruiz,maria@example.com,Analyst,staff,,,False,False
""",
    "baseline/roles.csv": """\
NameConcat,Email Address:,User name,Title,Groups
Ann Abel,ann@example.com,aabel,Analyst,"vpn,staff"
Bob Baker,bob@example.com,bbaker,Engineer,"staff,vpn"
Di Dunn,di@example.com,ddunn,Manager,staff
Ed Eng,ed@example.com,eeng,Analyst,staff
Flo Fox,flo@home.test,,Analyst,staff
Gus Gray,gus@example.com,ggray,Analyst,staff
Zoë O’Neil,zoe@example.com,zoneil,Analyst,staff
Lee Left,lee@example.com,lleft,Analyst,staff
""",
    "contractors/agency.csv": """\
TITLE,NAME,EMAIL
Consultant,Kim Vendor,KIM@vendor.test
Consultant,Pat Pending,pat@vendor.test
Consultant,No Mail,
""",
    "reviewed/worklist.csv": """\
name,SamAccountName
di dunn,ddunn
ed eng,eeng
flo fox,ffox
""",
}
TOKENS_CSV = "token,applies_to\na-,service_login\nsvc,service_login\nsvc,admin_name\n"


def write_company_files(base_dir: Path) -> dict[str, str]:
    """Write the input files under ``base_dir`` and return their paths by table name.

    The HR roster is encoded as cp1252.
    """
    for relative_path, content in FILES.items():
        path = base_dir / "files" / relative_path
        path.parent.mkdir(parents=True)
        path.write_bytes(
            content.encode("cp1252" if relative_path.startswith("hr") else "utf-8")
        )
    (base_dir / "tokens.csv").write_text(TOKENS_CSV)
    return {
        "hr_roster": f"{base_dir}/files/hr/roster.csv",
        "directory_accounts": f"{base_dir}/files/accounts",
        "role_baseline": f"{base_dir}/files/baseline",
        "contractor_list": f"{base_dir}/files/contractors",
        "reviewed_worklist": f"{base_dir}/files/reviewed",
        "exclusion_tokens": f"{base_dir}/tokens.csv",
    }
